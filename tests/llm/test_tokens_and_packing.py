"""Token ids against the tokenizers library; packing as an exact round trip."""

import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardscreen.llm.bpe import BytePairEncoder
from cardscreen.llm.packing import pack_documents
from cardscreen.llm.token_counts import count_tokens, default_tokenizer, load_encoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

ODD = ["", None, "  ", "a   b", "foo \n bar", "it's  we'll", "<|endoftext|>x <|endoftext|>", "a" * 5000, "日本語 ½ x²", "x \x1cy \x85 z"]


def _texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice(" \n\taab'sl1.é日<| ") for _ in range(rng.randrange(40))) for _ in range(500)]


def test_ids_equal_the_library(spark):
    library, texts = Tokenizer.from_file(default_tokenizer()), _texts()
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder = load_encoder(default_tokenizer())
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == wanted
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, default_tokenizer()).collect()}
    assert got == {i: len(w) for i, w in enumerate(wanted)}
    assert count_tokens(docs.limit(0), default_tokenizer()).count() == 0


def test_a_word_is_merged_once_whatever_surrounds_it(monkeypatch):
    encoder, sizes = BytePairEncoder(Path(default_tokenizer()).read_text(encoding="utf-8")), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda symbols, owner: sizes.append(len(symbols)) or merge(symbols, owner))
    texts = pa.array(["one word, a word. No word! (word)", "a word; word's word\nword"])
    for _ in range(2):
        list(encoder.encode(texts))
    assert sum(sizes) == sum(map(len, ["one", " word", ",", " a", ".", " No", "!", " (", "word", ")", "a", ";", "'s", "\n"]))


def test_a_vocabulary_may_merge_spaces_with_line_breaks():
    spec = json.loads(Path(default_tokenizer()).read_text(encoding="utf-8"))
    spec["added_tokens"], vocab = [], spec["model"]["vocab"]
    pairs = [["Ċ", "Ġ"], ["ĊĠ", "Ċ"], ["Ġ", "Ġ"]]
    for left, right in pairs:
        vocab.setdefault(left + right, max(vocab.values()) + 1)
    spec["model"]["merges"] = pairs + [m for m in spec["model"]["merges"] if m not in pairs and m not in map(" ".join, pairs)]
    library, texts = Tokenizer.from_str(json.dumps(spec)), [t or "" for t in _texts()] + ["a\n \nb", "a\n \n b", "a\n "]
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in BytePairEncoder(json.dumps(spec)).encode(pa.array(texts))] == wanted


def test_pieces_put_together_are_the_documents(spark):
    rng = random.Random(2)
    texts = _texts()[:60] + [" ".join(rng.choice(["some.", "words", "here"]) for _ in range(rng.randrange(3000))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    pieces = pack_documents(docs, default_tokenizer(), with_ids=True).collect()
    library, joined, sequences = Tokenizer.from_file(default_tokenizer()), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(joined.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        joined[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert joined == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_sequences_follow_the_training_time_over_files_of_unequal_size(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i} " * 300, f"s{i % 3}", 0) for i in range(300)], "doc_id long, text string, source string, n_chars int")
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    edges = (0, 0.05, 0.15, 0.5, 0.6, 1.01)
    for a, b in zip(edges, edges[1:]):
        mixed.where((F.col("training_time") >= a) & (F.col("training_time") < b)).coalesce(1).write.mode("append").parquet(f"{scratch}/mixed")
    times = {}
    for r in mixed.collect():
        times.setdefault(r.doc_id, set()).add(r.training_time)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = corpus_pipeline.pack(spark, spark.read.parquet(f"{scratch}/mixed"), "").orderBy("sequence_id", "offset").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({p.sequence_id >> 33 for p in pieces}) > 1 and {p.doc_id for p in pieces} == set(times)
    now = 0.0
    for p in pieces:  # a document may be read more than once
        later = [t for t in times[p.doc_id] if t >= now]
        assert later
        now = min(later)
