"""Scores of texts under an n-gram model with deleted interpolation.

The probability of a word is a mixture of its relative frequency after the word before, its relative
frequency in all text, and an even share for any word. How far each can be trusted depends on how
often the word before was seen, so contexts are put into buckets by frequency and each bucket has its
own weights. Expectation-maximisation finds the weights that fit a part of the training texts whose
own counts are taken out (deleted) for it.

Every distinct word and word pair of the corpus is counted. Documents form blocks of a few MB. A
block sends each of its distinct n-grams once, as sorted 64-bit hashes with a count, to the task that
adds up that range of hashes, and gets the totals back in the same order. So a frequent word costs one
entry per block, however many documents hold it, and no table of n-grams is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardscreen.session import stored
from cardscreen.sources.tables import read_table

FOLDS, HELD_OUT, DELETED = 7, 2, 3  # documents by a hash of the id: never learned from; weights fitted on
BLOCK_ROWS = 2_500
BLOCKS_PER_RANGE = 2
CONTEXT_BUCKETS = 16  # by powers of two of the context's count
STEPS_PER_DECADE = 20  # resolution of relative frequencies while weights are fitted
ROUNDS = 50
MIXER = np.uint64(0x9E3779B97F4A7C15)
END = ""  # closes each text, and is the word before its first


class Tokens:
    """The words of some texts as numbers, each text closed by an end token."""

    def __init__(self, texts: pa.Array):
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
        coded = words.flatten().dictionary_encode()
        vocabulary = [*coded.dictionary.to_pylist(), END]
        codes, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
        if END in vocabulary[:-1]:  # white space at a text's edge splits off an empty word
            real = codes != vocabulary.index(END)
            codes, doc = codes[real], doc[real]
        self.lengths = np.bincount(doc, minlength=len(texts)) + 1
        self.codes = np.insert(codes, np.cumsum(self.lengths - 1), len(vocabulary) - 1).astype(np.int64)
        self.doc = np.repeat(np.arange(len(texts)), self.lengths)
        hashes = np.array([xxh64_intdigest(w) for w in vocabulary], dtype=np.uint64)
        self.word = hashes[self.codes]
        # the word before a text's first is the end of the text before it
        self.before = np.r_[hashes[-1:], self.word[:-1]]
        pair = (self.before * MIXER) ^ self.word
        pair = (pair ^ (pair >> np.uint64(32))) * MIXER
        self.pair = pair & ~np.uint64(255)  # 56 bits tell pairs apart and take less room


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``block, part``: the rows in compressed parts by block. Texts that weights are fitted on have
    blocks of their own, with negative numbers."""
    count = max(1, -(-docs.count() // BLOCK_ROWS))
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    fold = F.crc32(name.cast("binary")) % FOLDS
    at = F.pmod(F.xxhash64(name), F.lit(count)).cast("int")
    small = F.pmod(F.xxhash64(name), F.lit(-(-count // FOLDS))).cast("int")
    rows = docs.select(
        F.when(fold == DELETED, -1 - small).otherwise(at).alias("block"),
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), (fold == HELD_OUT).alias("held_out"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            edges = [0, *(np.flatnonzero(np.diff(blocks[order])) + 1).tolist(), len(order)]
            numbers, parts = [], []
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    part, sink = batch.take(pa.array(order[a:b])).select(["id", "text", "held_out"]), pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                        writer.write_batch(part)
                    numbers.append(int(blocks[order[a]]))
                    parts.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    return rows.mapInArrow(pack, "block int, part binary")


def _unpack(parts: pd.Series) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in parts]).combine_chunks()


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, highest first: the high bytes hardly change and compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _ask(range_bits: int):
    """A block's distinct n-grams by range of hashes, with their counts in texts learned from."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        table = _unpack(rows["part"])
        tokens, out = Tokens(table["text"].combine_chunks()), []
        learned = ~table["held_out"].to_numpy(zero_copy_only=False)[tokens.doc]
        for order, grams in ((1, tokens.word), (2, tokens.pair)):
            keys, at = np.unique(grams, return_inverse=True)
            counts = np.bincount(at, weights=learned, minlength=len(keys)).astype(np.uint32)
            ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
            edges = np.searchsorted(ranges, np.arange(2**range_bits + 1))
            for r, (a, b) in enumerate(zip(edges, edges[1:])):
                out.append((order, r, int(rows["block"].iloc[0]), _planes(keys[a:b]), counts[a:b].tobytes()))
        return pd.DataFrame(out, columns=["order", "range", "block", "keys", "counts"])

    return ask


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """The totals of each block's n-grams, in its own order. Blocks that weights are fitted on also get
    totals without the counts of all such blocks. One more row has the number of distinct n-grams
    learned and of all their occurrences."""
    keys = [_keys(k) for k in rows["keys"]]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]]).astype(np.float64)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    deleted = np.repeat((rows["block"] < 0).to_numpy(), [len(k) for k in keys])
    total = np.bincount(at, weights=counts, minlength=len(distinct))
    others = np.bincount(at, weights=counts * ~deleted, minlength=len(distinct))
    edges = np.cumsum([0, *map(len, keys)])
    pack = lambda values, a, b: values[at[a:b]].astype(np.uint32).tobytes()
    out = [
        (o, r, block, pack(total, a, b), pack(others, a, b) if block < 0 else b"", 0, 0, 0)
        for o, r, block, a, b in zip(rows["order"], rows["range"], rows["block"], edges, edges[1:])
    ]
    first = rows.iloc[0]
    sums = int((total > 0).sum()), int(total.sum()), int(others.sum())
    out.append((first["order"], first["range"], None, b"", b"", *sums))
    frame = pd.DataFrame(out, columns=["order", "range", "block", "total", "others", "distinct", "learned", "kept"])
    return frame.astype({"block": "Int32"})


def _frequencies(tokens: Tokens, answers: pd.DataFrame, column: str, size: int) -> tuple[np.ndarray, ...]:
    """For each token: its count, its relative frequencies after the word before and in all text, and
    the bucket of the word before."""
    answers = answers.sort_values(["order", "range"])
    of = lambda order: np.frombuffer(b"".join(answers.loc[answers["order"] == order, column]), np.uint32)
    words, word_counts = np.unique(tokens.word, return_inverse=True)[1], of(1)
    count = word_counts[words].astype(np.float64)
    context = np.r_[word_counts[words[-1:]], count[:-1]]  # every block ends with an end token
    pair = of(2)[np.unique(tokens.pair, return_inverse=True)[1]]
    after = np.divide(pair, context, out=np.zeros(len(pair)), where=context > 0)
    bucket = np.minimum(np.frexp(context)[1], CONTEXT_BUCKETS - 1)
    return count, after, count / max(1, size), bucket


def fit_weights(seen: pd.DataFrame, even: float, rounds: int = ROUNDS) -> np.ndarray:
    """Mixture weights (after the word before, in all text, even) for each bucket of contexts, by
    expectation-maximisation. ``seen`` has the number ``n`` of tokens for each ``bucket`` and pair of
    relative frequencies ``after`` and ``overall``."""
    weights = np.tile([0.4, 0.5, 0.1], (CONTEXT_BUCKETS, 1))
    if seen.empty:
        return weights
    parts = np.stack([seen["after"], seen["overall"], np.full(len(seen), even)], axis=1)
    bucket, n = seen["bucket"].to_numpy(), seen["n"].to_numpy(dtype=np.float64)
    for _ in range(rounds):
        shares = weights[bucket] * parts
        shares *= (n / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, s, CONTEXT_BUCKETS) for s in shares.T], axis=1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space. The model learns from
    the rows whose id hashes to another fold than the held-out one; both scores are log10
    probabilities of the whole text, ``base_score`` by single words with one added to each count. A
    null or empty text is its end token alone, rows without an id form one fold, repeated rows count
    each by themselves, other columns are not read, and an empty table gives an empty result.
    """
    parts = _blocks(docs, id_col, text_col)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    blocks = -(-docs.count() // BLOCK_ROWS)
    range_bits = max(0, (blocks // BLOCKS_PER_RANGE).bit_length())
    asked = parts.groupBy("block").applyInPandas(_ask(range_bits), "order int, range int, block int, keys binary, counts binary")
    answers = asked.groupBy("order", "range").applyInPandas(
        _answer, "order int, range int, block int, total binary, others binary, distinct long, learned long, kept long"
    )
    answers = stored(answers, "language_model")
    totals = answers.where("block is null and order = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "learned", "kept")])
    distinct, learned, kept = totals.first()
    answers = answers.where("block is not null")

    def look(texts: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        tokens = Tokens(_unpack(texts["part"])["text"].combine_chunks())
        _, after, overall, bucket = _frequencies(tokens, answer, "others", kept)
        step = lambda f: np.where(f > 0, np.round(np.log10(np.maximum(f, 1e-30)) * STEPS_PER_DECADE), 1).astype(np.int64)
        cells = pd.DataFrame({"bucket": bucket, "after": step(after), "overall": step(overall)})
        return cells.groupby(["bucket", "after", "overall"]).size().reset_index(name="n")

    deleted = parts.where("block < 0").groupBy("block").cogroup(answers.where("block < 0").groupBy("block"))
    cells = deleted.applyInPandas(look, "bucket long, after long, overall long, n long")
    # frequencies in steps: the number of cells is bounded whatever the input
    seen = cells.groupBy("bucket", "after", "overall").agg(F.sum("n").alias("n")).toPandas()
    for c in ("after", "overall"):
        seen[c] = np.where(seen[c] > 0, 0.0, 10.0 ** (seen[c] / STEPS_PER_DECADE))
    weights, even = fit_weights(seen, 1 / (distinct + 1)), 1 / (distinct + 1)

    def score(texts: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        table = _unpack(texts["part"])
        tokens = Tokens(table["text"].combine_chunks())
        count, after, overall, bucket = _frequencies(tokens, answer, "total", learned)
        w = weights[bucket]
        by_doc = lambda values: np.bincount(tokens.doc, weights=values, minlength=table.num_rows)
        return pd.DataFrame({
            "id": table["id"].to_pandas(),
            "held_out": table["held_out"].to_pandas(),
            "n_tokens": tokens.lengths,
            "n_known": by_doc(count > 0).astype(np.int64),
            "train_tokens": learned,
            "base_score": by_doc(np.log10((count + 1) / (learned + distinct + 1))),
            "score": by_doc(np.log10(w[:, 0] * after + w[:, 1] * overall + w[:, 2] * even)),
        })

    scored = parts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under word counts of the other documents."""
    return score_texts(read_table(spark, data_dir, "documents"))
