"""Token alignment, compared with a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest

from patronage.llm.alignment import alignment_report
from patronage.llm.pieces import byte_letters

# Made up for the test: odd white space, other scripts, special tokens as text, repeats.
TEXTS = [
    "The quick brown fox", "  two  spaces ", "a\n\n b\tc \n", "x", " ", "\n", None, "", "<|endoftext|> is text </s>",
    "naïve café, don't! 12345", "日本語のテキスト and ŝĉ 😀😀", "has ▁ mark", "aaa aaaa aaaaa aa", "The quick brown fox",
    "\x00 control \x1c x\x1c  y\x85 z", "word " * 3000, "longword" * 4000, "a　b ​ c  d 　 e", "é ﬁ ½ Ⅷ",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, paths):
    """Expected rows without ``doc_id``, from whole texts and lists of token ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    letters = byte_letters()
    docs = []
    for text in texts:
        whole = f" {text}".encode()
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [
            bytes.fromhex(p[3:5]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b))
        ]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            docs.append(([], [], [], []))
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            ends = list(accumulate(map(len, parts)))
            spans.append([(end - len(part), end) for end, part in zip(ends, parts)])
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, links, i, j = [], [], 0, 0
        for cut in cuts:
            i0, j0 = i, j
            while i < len(a) and spans[0][i][1] <= cut:
                i += 1
            while j < len(b) and spans[1][j][1] <= cut:
                j += 1
            groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
            links += [
                (a[x], b[y]) for x in range(i0, i) for y in range(j0, j)
                if max(spans[0][x][0], spans[1][y][0]) < min(spans[0][x][1], spans[1][y][1])
            ]
        docs.append((a, b, groups, links))
    counts = Counter(pair for *_, links in docs for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for a, b, groups, links in docs
    ]


def test_equals_the_plain_version(spark, paths):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    found = {row[0]: tuple(row[1:]) for row in alignment_report(docs, *paths).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS, paths)


def test_repeated_rows_and_an_empty_table(spark, paths):
    docs = spark.createDataFrame([(7, "same text"), (7, "same text")], "doc_id long, text string")
    first, second = alignment_report(docs, *paths).collect()
    assert first == second and first.count_sum == 2 * first.n_links
    assert alignment_report(docs.where("doc_id < 0"), *paths).count() == 0
