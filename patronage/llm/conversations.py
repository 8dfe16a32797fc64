"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message and then user and
assistant in turn, ending with the assistant.  Rows can be kept, given another
role or deleted, and empty messages inserted.

Where a conversation stands is one of four states.  Costs of reaching each state
from the front and of finishing from it to the back meet in the middle of the
rows; the best crossing splits the rows in two, and each half is split again.
That takes no more memory than the rows themselves.  Very long conversations are
cut into stretches, whose costs between all states are put together first.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.shared import stage

#: States: nothing yet, after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
FAR = 1 << 60
#: Cost of inserting what a conversation lacks at its end.
TAIL = {START: 0, SYSTEM: 4, USER: 2, ASSISTANT: 0}
TAIL_EDITS = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
#: Rows by the initial of their role (x: another) when sound, truncated, or to be deleted.
SOUND, TRUNCATED, DOOMED = "suax", "SUAX", "1234"
#: What is done, for each edit that :func:`best_edits` returns: insert a user or an
#: assistant, change the role to one, keep, delete.
EDITS, INITIALS = "uaUA=-", "IIRRKD"
#: Bits of a row number within a stretch.
STRETCH_BITS = 16


def after(state: int, role: str) -> int | None:
    """The state after a message with this initial, or None where it cannot stand."""
    if role == "s":
        return SYSTEM if state == START else None
    if role == "u":
        return None if state == USER else USER
    return ASSISTANT if role == "a" and state == USER else None


def missing(state: int) -> str:
    """The role that may be inserted in a state."""
    return "a" if state == USER else "u"


@lru_cache(None)
def row_edits(state: int, row: str) -> tuple[tuple[int, str, str, int], ...]:
    """Ways to go over one row: cost, initials of the edits, the edits, and the state reached."""
    found, cost, made = [], 0, ""
    for _ in range(3):  # more than two inserts lead nowhere new
        found.append((cost + 3, "I" * len(made) + "D", made + "-", state))
        if row not in DOOMED:
            late = int(row in TRUNCATED)
            own, new = after(state, row.lower()), missing(state)
            if own is not None:
                found.append((cost + late, "I" * len(made) + "K", made + "=", own))
            found.append((cost + late + 2, "I" * len(made) + "R", made + new.upper(), after(state, new)))
        cost, made, state = cost + 2, made + missing(state), after(state, missing(state))
    return tuple(found)


@lru_cache(None)
def forward(reached: tuple, row: str) -> tuple[int, tuple]:
    """Costs and ranks of the states after one more row; the first number is to be added to all costs.

    Of the cheapest ways into each state the one with the least initials counts,
    and states are ranked by these.  As each way ends with its row, none is the
    beginning of another, so the ranks decide between whole conversations.
    """
    ways: dict[int, tuple] = {}
    for state, (cost, rank) in enumerate(reached):
        if cost < FAR:
            for more, initials, _, to in row_edits(state, row):
                ways[to] = min(ways.get(to, (FAR,)), (cost + more, rank, initials))
    least = min(way[0] for way in ways.values())
    order = sorted(way[1:] for way in ways.values())
    return least, tuple((ways[s][0] - least, order.index(ways[s][1:])) if s in ways else (FAR, 0) for s in range(4))


@lru_cache(None)
def backward(left: tuple, row: str) -> tuple[int, tuple]:
    """Costs from each state before a row to the end, given those after it."""
    costs = [min(min(more + left[to], FAR) for more, _, _, to in row_edits(state, row)) for state in range(4)]
    least = min(costs)
    return least, tuple(cost - least if cost < FAR else FAR for cost in costs)


def reach(rows: str, start: int) -> tuple[int, tuple]:
    """Costs and ranks of the states after all rows, from one state."""
    total, found = 0, tuple((0 if s == start else FAR, 0) for s in range(4))
    for row in rows:
        more, found = forward(found, row)
        total += more
    return total, found


def best_edits(rows: str, start: int, end: int) -> str:
    """The cheapest edits from one state to another, of equal ones those with the least initials."""
    if len(rows) == 1:
        return min(way for way in row_edits(start, rows) if way[3] == end)[2]
    half = len(rows) // 2
    _, front = reach(rows[:half], start)
    back = tuple(0 if s == end else FAR for s in range(4))
    for row in reversed(rows[half:]):
        _, back = backward(back, row)
    crossing = min(range(4), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return best_edits(rows[:half], start, crossing) + best_edits(rows[half:], crossing, end)


def join_stretches(stretches: list[list[tuple]]) -> tuple[int, list[int]]:
    """The cost of a whole conversation and the state at each end of its stretches.

    Each stretch gives, for every state before it, what :func:`reach` returns.
    """
    total, now, came = 0, [(0, 0), (FAR, 0), (FAR, 0), (FAR, 0)], []
    for stretch in stretches:
        ways = []
        for to in range(4):
            ways.append(min(
                (min(cost + base + found[to][0], FAR), rank, found[to][1], state)
                for state, ((cost, rank), (base, found)) in enumerate(zip(now, stretch))
            ))
        order, least = sorted(way[1:3] for way in ways), min(way[0] for way in ways)
        now = [(way[0] - least if way[0] < FAR else FAR, order.index(way[1:3])) for way in ways]
        came.append([way[3] for way in ways])
        total += least
    last = min(range(4), key=lambda s: (now[s][0] + TAIL[s], now[s][1]))
    states = [last]
    for before in reversed(came):
        states.append(before[states[-1]])
    return total + now[last][0] + TAIL[last], states[::-1]


def ordered_rows(rows: DataFrame) -> DataFrame:
    """Rows in order with their faults, staged: ``conv_id``, ``place``, ``turn``, ``role``, ``text``, ``fault``, ``kind``.

    ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null.  ``kind`` is the row's
    letter in :data:`SOUND`, :data:`TRUNCATED` or :data:`DOOMED`.
    """
    known = rows.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    message = F.sha2(F.encode(F.concat(F.length("role"), F.lit(":"), F.col("role"), F.col("text")), "UTF-8"), 256)
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    # Messages that stand at several turns of a conversation, and the first of these.
    repeated = stage(
        known.groupBy("conv_id", message.alias("message")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .where("first < last").select("conv_id", "message", "first"), "repeated-messages",
    )
    copies = known.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
    marked = copies.withColumn("message", message).join(repeated, ["conv_id", "message"], "left")
    ordered = (
        marked.withColumn("later", F.coalesce(at > F.col("first"), F.lit(False)))
        .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
    end = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(end == "", "blank").when(F.col("later") | (F.col("copy") > 1), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    kind = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, SOUND, DOOMED))
        .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    )
    placed = ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text", fault.alias("fault"))
    return stage(placed.withColumn("kind", kind), "ordered-messages")


def find_edits(ordered: DataFrame) -> DataFrame:
    """The edits of each stretch of rows.

    Returns ``conv_id``, ``stretch``, ``first`` (its first place), ``cost`` (of the whole
    conversation), ``illegal`` (rows whose successor may not follow them) and
    ``edits``: letters of :data:`EDITS`; those of each row end with the one for itself.
    """

    def costs(batches):
        import pyarrow as pa

        for batch in batches:
            found = [repr([reach(rows, state) for state in range(4)]) for rows in batch.column("rows").to_pylist()]
            yield batch.append_column("costs", pa.array(found, pa.string()))

    def choose(batches):
        import ast

        import pyarrow as pa

        for batch in batches:
            columns = []
            for parts in batch.column("parts").to_pylist():
                cost, states = join_stretches([ast.literal_eval(part["costs"]) for part in parts])
                columns.append((cost, [[p["stretch"], *ends] for p, *ends in zip(parts, states, states[1:])]))
            own = [pa.array(c, k) for c, k in zip(zip(*columns), (pa.int64(), pa.list_(pa.list_(pa.int64()))))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *own], ["conv_id", "cost", "ends"])

    def solve(batches):
        import pyarrow as pa

        for batch in batches:
            asked = zip(*(batch.column(c).to_pylist() for c in ("rows", "start", "end", "is_last")))
            edits = [best_edits(rows, start, end) + (TAIL_EDITS[end] if last else "") for rows, start, end, last in asked]
            names = ["conv_id", "stretch", "first", "cost", "illegal"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(edits, pa.string())], [*names, "edits"])

    conv_id = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}"
    stretches = stage(
        ordered.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
        .agg(F.expr("listagg(kind) within group (order by place)").alias("rows"), F.min("place").alias("first")), "stretches",
    )
    parts = stretches.select("conv_id", "stretch", "rows").mapInArrow(costs, f"{conv_id}, stretch long, rows string, costs string")
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", "costs"))).alias("parts"))
    ends = whole.mapInArrow(choose, f"{conv_id}, cost long, ends array<array<long>>")
    ends = ends.select("conv_id", "cost", F.posexplode("ends").alias("at", "own"), F.size("ends").alias("n")).select(
        "conv_id", "cost", F.expr("own[0]").alias("stretch"), F.expr("own[1]").alias("start"), F.expr("own[2]").alias("end"),
        (F.col("at") == F.col("n") - 1).alias("is_last"),
    )
    following = F.lead(F.left("rows", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("stretch"))
    initials = F.translate(F.concat("rows", following), TRUNCATED + DOOMED, SOUND + SOUND)
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    solved = stretches.withColumn("illegal", illegal.cast("long")).join(ends, ["conv_id", "stretch"])
    return stage(solved.mapInArrow(solve, f"{conv_id}, stretch long, first long, cost long, illegal long, edits string"), "edits")


def repaired_rows(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place``, ``part``, ``role``, ``text`` and ``edit``.

    ``place`` and ``part`` give their order; ``edit`` is ``keep``, ``rerole`` or ``insert``.
    """
    steps = edits.select("conv_id", "first", F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[UA=-]|[ua]+$"), 0)).alias("at", "own"))
    steps = steps.select("conv_id", (F.col("first") + F.col("at")).alias("place"), F.posexplode(F.split("own", "")).alias("part", "edit"))
    role = F.when(F.lower("edit") == "u", "user").otherwise("assistant")
    inserted = steps.where("edit in ('u', 'a')").select("conv_id", "place", "part", role.alias("role"), F.lit("").alias("text"), F.lit("insert").alias("edit"))
    own = steps.where("edit in ('U', 'A', '=')").select("place", "part", "edit")
    changed = F.col("edit") != "="
    kept = ordered.select("conv_id", "place", F.col("role").alias("old"), "text").join(own, "place").select(
        "conv_id", "place", "part", F.when(changed, role).otherwise(F.col("old")).alias("role"), "text",
        F.when(changed, "rerole").otherwise("keep").alias("edit"),
    )
    return inserted.union(kept)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair every conversation and return its messages as :func:`repaired_rows` does.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn,
    null first, then by role and text.  A null role or text counts as one space;
    rows without ``conv_id`` are left out, other columns ignored.  Keeping a row is
    free, changing its role to user or assistant costs 2, deleting it 3, inserting
    an empty message 2, and leaving a truncated row in 1.  Blank and repeated rows
    must go.  A conversation of which nothing is left has no row.
    """
    ordered = ordered_rows(rows)
    return repaired_rows(ordered, find_edits(ordered))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's lines ``role:text``, joined by line breaks.

    A digest has to see its lines in order, so they flow through one task per
    conversation, without being held.
    """

    def run(batches):
        import pyarrow as pa

        now, digest = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != now:
                    if digest is not None:
                        yield result()
                    now, digest, line = conv, hashlib.sha256(), f"{role}:{text}"
                else:
                    line = f"\n{role}:{text}"
                digest.update(line.encode())
        if digest is not None:
            yield result()

    lines = repaired.select("conv_id", "place", "part", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return lines.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    One row for each ``conv_id`` of ``conversations``, with or without ``rows``:
    ``gaps`` (turns missing between the first and the last), ``blank``, ``duplicate``
    and ``truncated`` (rows by their first fault), ``illegal`` (rows whose successor
    may not follow them), ``cost``, ``audit`` (initials of the edits: Delete, Insert,
    Keep, Rerole) and ``repaired_sha256``.
    """
    ordered = ordered_rows(rows)
    edits = find_edits(ordered)
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    turns = ordered.groupBy("conv_id", "turn").agg(*faults).groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    whole = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.max("cost").alias("cost"), F.expr("listagg(edits) within group (order by stretch)").alias("audit")
    )
    found = conversations.select("conv_id").where("conv_id is not null").distinct()
    for part in (turns, whole, conversation_digests(repaired_rows(ordered, edits))):
        found = found.join(part, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *numbers, F.translate(F.coalesce("audit", F.lit("")), EDITS, INITIALS).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
