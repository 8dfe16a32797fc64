"""Exact top-k search by inner product with MaxScore pruning.

Vectors are split into shards.  A shard keeps, for each dimension and sign, a
posting list of the vectors that have it.  A query takes its dimensions in order
of the most they can add.  Those that together cannot lift a vector into the top
k are non-essential: only the postings of the others are traversed, and the
remaining terms are probed for vectors that can still compete.  The best of all
shards are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.shared import stage

#: Vectors of a shard and queries of a block; both bound what one task holds.
SHARD = 8192
QUERIES = 2048


class Shard:
    """Posting lists of some integer vectors, searched for the best inner products."""

    def __init__(self, ids, vectors):
        import numpy as np

        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.postings = {}  # by dimension and sign: vectors by falling weight
        self.most = np.zeros((2, vectors.shape[1]), np.int64)
        for d in range(vectors.shape[1]):
            column = self.vectors[:, d]
            for negative, weights in ((0, column), (1, -column)):
                at = np.flatnonzero(weights > 0)
                at = at[np.argsort(-weights[at], kind="stable")]
                self.postings[d, negative] = at, weights[at]
                self.most[negative, d] = weights[at[0]] if len(at) else 0

    def top(self, query_id, query, k: int):
        """Up to ``k`` rows (id, score), best first, equal scores by id; the query's own id is left out."""
        import numpy as np

        sign = (query < 0).astype(np.int64)
        weight = np.abs(query)
        bound = weight * self.most[sign, np.arange(len(query))]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        other = self.ids != query_id
        # A first threshold: the k-th best of vectors that lead the strongest postings.
        leads = [self.postings[d, sign[d]][0][: 4 * k] for d in order[:4].tolist()]
        leads = np.unique(np.concatenate([*leads, np.arange(min(len(self.ids), 2 * k))]))
        scores = self.vectors[leads[other[leads]]] @ query
        least = np.partition(scores, -k)[-k] if len(scores) >= k else None
        # Terms from here on cannot reach the threshold by themselves.
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
        essential = len(order) if least is None else int(np.searchsorted(-rest, -least, "right"))
        gained = np.zeros(len(self.ids), np.int64)
        for d in order[:essential].tolist():
            at, weights = self.postings[d, sign[d]]
            gained[at] += weight[d] * weights
        if least is None:
            left = np.flatnonzero(other)
        else:
            enough = gained + rest[min(essential, len(order))] >= least
            left = np.flatnonzero(enough & other)
        # Probe the competitors: what counts against them, then term by term what is left to gain.
        known = order[:essential]
        score = self.vectors[np.ix_(left, known)] @ query[known]
        for i in range(essential, len(order)):
            if least is not None:
                fit = score + rest[i] >= least
                left, score = left[fit], score[fit]
            score = score + self.vectors[left, order[i]] * query[order[i]]
        unbounded = np.setdiff1d(np.flatnonzero(query), order)  # terms that can only lower a score here
        score = score + self.vectors[np.ix_(left, unbounded)] @ query[unbounded]
        best = np.lexsort((self.ids[left], -score))[:k]
        return self.ids[left[best]], score[best]


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``scale``, rounded down.

    Rows are left out if the id or the vector is null, or a component is null or not finite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"),
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``weights`` (array of long; missing trailing
    components count as 0).  ``is_query`` picks the rows to search for.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller id.  Rows that share a query's id are not its results, and a
    repeated row is one vector.
    """
    rows = stage(vectors.dropDuplicates(["vec_id"]), "vectors")
    shards = -(-rows.count() // SHARD) or 1
    blocks = -(-rows.where(is_query).count() // QUERIES) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Each shard meets each block of queries in one group of bounded size.
    stored = rows.withColumn("shard", dealt(shards)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where(is_query).withColumn("block", dealt(blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(stored, asked):
        import numpy as np
        import pyarrow as pa

        def matrix(table, width):
            weights = table.column("weights").combine_chunks()
            sizes = weights.value_lengths().to_numpy(zero_copy_only=False)
            found = np.zeros((len(sizes), width), np.int64)
            found[np.arange(width) < sizes[:, None]] = weights.flatten().to_numpy(zero_copy_only=False)
            return found

        found = []
        if stored.num_rows and asked.num_rows:
            width = max(max(map(len, t.column("weights").to_pylist())) for t in (stored, asked))
            shard = Shard(stored.column("vec_id").to_numpy(), matrix(stored, width))
            for query_id, query in zip(asked.column("vec_id").to_pylist(), matrix(asked, width)):
                ids, scores = shard.top(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    cells = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    best = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
