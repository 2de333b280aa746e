"""Token alignment against a plain version that compares all token ranges of a text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardscreen.llm import alignment as A


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def _symbols() -> dict[str, int]:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _tokens(tokenizers, text):
    """(id, first byte, byte after the last) of both sides; nothing if the bytes differ."""
    first, second = tokenizers
    symbols = _symbols()
    a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    sides = []
    for side in (a, b):
        if not text or b"".join(x for _, x in side) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(x) for _, x in side]).tolist()
        sides.append([(i, end - len(x), end) for (i, x), end in zip(side, ends)])
    return sides


def _expected(tokenizers, rows):
    tokens = [_tokens(tokenizers, text or "") for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] for a, b in tokens]
    count = Counter(pair for text in links for pair in text)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    out = []
    for (row_id, _), (a, b), linked in zip(rows, tokens, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            ",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(count[p] == best[p[1]] for p in linked)
        out.append((row_id, len(a), len(b), len(groups), len(linked), n_best, sum(count[p] for p in linked), digest))
    return out


# Made-up texts: special strings, marks that the second side reads as spaces, runs of spaces, bytes
# without a piece of their own, one word without a common end, and empty texts.
TEXTS = [
    "The quick brown fox, the lazy dog.", "<|endoftext|> and <s> are plain</s>", "a ▁ b", "  two  spaces ", "",
    None, "\U0001f600\U0001f469‍\U0001f680 ok\x00\x01", "antidisestablishmentarianismus" * 3, "\n\n\ttabs\r\n", "Straßenbahnöffnungszeiten 12345678",
    " ", "#" * 300,
]


def test_alignment_equals_comparing_all_ranges(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(A, "BLOCK_BYTES", 100)
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0]), (0, "the"), (None, "The")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id LONG, text STRING, pairs STRING").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    got = A.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(tokenizers, rows), key=str)
    assert A.align_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_documents(spark, small_dir, tokenizers):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    short = [row for row in rows if len(row[1] or "") < 2000]
    docs = spark.createDataFrame(short, "doc_id LONG, text STRING")
    folder = os.environ["TOKENIZER_DIR"]
    got = A.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, got.collect())) == sorted(_expected(tokenizers, short))
    assert A.document_alignment(spark, small_dir).count() == len(rows)


def test_cuts_are_the_common_ends():
    chance = np.random.default_rng(1)
    for size in (1, 2, 10, 500):
        a, b = (np.unique(np.append(chance.integers(1, 3 * size, size), 3 * size)) for _ in range(2))
        cuts = A.find_cuts(a, b, np.array([0, len(a)]))
        assert cuts.shared.tolist() == np.isin(a, b).tolist()
        assert cuts.covering.tolist() == np.searchsorted(b, a).tolist()
