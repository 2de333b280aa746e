"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes. Where both end a token at the same byte, the text falls apart
into groups of tokens that stand for each other. Such ends are found by divide and conquer: a
common end near the middle of an interval is sought by bisection, and both halves are treated
likewise, until an interval has none. A token of one side is linked to each token of the other that
it overlaps, and how often two ids are linked in the whole corpus says how well they match.

Texts are encoded once, in blocks of a few megabytes. A block keeps the different links of each
of its texts as numbers into its own list of id pairs, which takes less room than the text. Only
these lists meet the counts of the whole corpus: one row per block and pair, not one per text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscreen.llm.bpe import BytePairEncoder
from cardscreen.llm.ragged import text_groups
from cardscreen.llm.token_counts import default_tokenizer
from cardscreen.operators.components import join_minimum
from cardscreen.session import stored
from cardscreen.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 2_000_000


class Cuts(NamedTuple):
    """For each token end of the first side: the token of the second side in which it lies, and
    whether that one ends there too."""

    covering: np.ndarray
    shared: np.ndarray


def find_cuts(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> Cuts:
    """Common ends of two tokenizations of the same bytes.

    ``ends_a`` and ``ends_b`` ascend over several texts laid end to end; ``starts`` are the first
    tokens of each text on the first side, and the number of its tokens in all. All open intervals
    take a step at once: each probes the end nearest to its middle that it has not yet tried.
    """
    covering, shared = np.zeros(len(ends_a), np.int64), np.zeros(len(ends_a), bool)
    low, high = starts[:-1], starts[1:]
    open_ = low < high
    low, high = low[open_], high[open_]
    tried = np.zeros(len(low), np.int64)
    while len(low):
        middle = (low + high) // 2
        probe = middle + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        inside = (probe >= low) & (probe < high)
        at = probe[inside]
        found = np.searchsorted(ends_b, ends_a[at])
        covering[at], shared[at] = found, ends_b[found] == ends_a[at]
        cut = np.zeros(len(low), bool)
        cut[inside] = shared[at]
        more = tried < 2 * (high - low)  # else both directions are used up: a group without a cut
        kept = np.repeat(np.arange(len(low)), np.where(cut, 2, more))  # in order, which bisection is faster with
        right = np.append(False, kept[1:] == kept[:-1])
        halved = cut[kept]
        low, high, tried = (
            np.where(right, probe[kept] + 1, low[kept]),
            np.where(halved & ~right, probe[kept], high[kept]),
            np.where(halved, 0, tried[kept] + 1),
        )
        open_ = low < high
        low, high, tried = low[open_], high[open_], tried[open_]
    return Cuts(covering, shared)


class Block(NamedTuple):
    """What is known of some texts before the whole corpus is."""

    sizes: np.ndarray  # per text: tokens of both sides, groups, links
    digests: list[str]
    pairs: np.ndarray  # different linked id pairs of the block, ascending
    counts: np.ndarray  # their links
    text_pairs: np.ndarray  # per text its different pairs, as text * len(pairs) + number of the pair
    text_counts: np.ndarray


@cache
def shared_aligner(spec: str, model: bytes) -> Aligner:
    """One aligner per process, so that tasks of a worker share what its encoder remembers."""
    return Aligner(spec, model)


class Aligner:
    """Aligns a byte-level BPE file (its JSON text) with a sentencepiece model (its bytes)."""

    def __init__(self, spec: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.spec, self.model = spec, model
        parsed = json.loads(spec)
        self.first = BytePairEncoder(json.dumps({**parsed, "added_tokens": []}))  # special strings are plain text
        self.second = SentencePieceProcessor(model_proto=model)
        lengths = {i: len(token) for token, i in parsed["model"]["vocab"].items()}  # a character for each byte
        self.length_a = np.array([lengths.get(i, 0) for i in range(1 + max(lengths))])
        self.bytes_b = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        number_a = [b"%d" % i for i in range(len(self.length_a))]
        number_b = [b"%d" % i for i in range(len(self.length_b))]
        # Ids as they are written: within their side of a group, at its end, and at the end of the text.
        self.written = [n + end for numbers, ends in ((number_a, b",|"), (number_b, b",;")) for end in (ends[:1], ends[1:]) for n in numbers]
        self.written += number_b

    def __reduce__(self) -> tuple:
        return shared_aligner, (self.spec, self.model)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides laid end to end, and where each text's begin. Texts that the second side
        changes have none."""
        spaced = [" " + text if text else "" for text in texts]
        first = list(self.first.encode(pa.array(spaced, pa.string())))
        second = self.second.encode(texts, num_threads=1)
        for i, (text, ids) in enumerate(zip(spaced, second)):
            if b"".join(map(self.bytes_b.__getitem__, ids)) != text.encode():
                first[i], second[i] = first[i][:0], []
        starts_a, starts_b = (np.cumsum([0, *map(len, side)]) for side in (first, second))
        ids_b = np.fromiter(chain.from_iterable(second), np.int64, starts_b[-1])
        return np.concatenate(first).astype(np.int64), starts_a, ids_b, starts_b

    def align(self, texts: list[str]) -> Block:
        a, starts_a, b, starts_b = self._encode(texts)
        covering, shared = find_cuts(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), starts_a)
        last_b = np.zeros(len(b), bool)
        last_b[covering[shared]] = True
        group_a, group_b = (np.cumsum(last) - last for last in (shared, last_b))

        begin = np.append(0, (covering + shared)[:-1]) if len(a) else covering  # first overlapping token
        linked = covering - begin + 1
        link_a = np.repeat(np.arange(len(a)), linked)
        link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(linked) - linked - begin, linked)
        pairs, number, counts = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True, return_counts=True)
        text = np.repeat(np.arange(len(texts)), np.diff(starts_a))
        text_pairs, text_counts = np.unique(text[link_a] * len(pairs) + number, return_counts=True)

        # Both sides in the order in which they are written: group by group, the first side before the second.
        written = np.empty(len(a) + len(b), np.int64)
        size_a, size_b = len(self.length_a), len(self.length_b)
        until_a, until_b = (np.cumsum(np.bincount(group)) for group in (group_a, group_b))  # tokens up to each group's end
        before_b = np.append(0, until_b)[group_a]
        written[np.arange(len(a)) + before_b] = a + size_a * shared
        ends_text = np.zeros(len(b), np.int64)
        ends_text[starts_b[1:][np.diff(starts_b) > 0] - 1] = size_b
        written[np.arange(len(b)) + until_a[group_b]] = b + 2 * size_a + size_b * last_b + ends_text
        tokens = list(map(self.written.__getitem__, written.tolist()))
        edges = (starts_a + starts_b).tolist()
        digests = [hashlib.sha256(b"".join(tokens[i:j])).hexdigest() if j > i else "" for i, j in zip(edges, edges[1:])]

        per_text = [np.bincount(text, weights, minlength=len(texts)).astype(np.int64) for weights in (shared, linked)]
        sizes = np.stack([np.diff(starts_a), np.diff(starts_b), *per_text])
        return Block(sizes, digests, pairs, counts, text_pairs, text_counts)


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(packed, 8 * count, codec="zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


_SIZES = ("n_a", "n_b", "n_groups", "n_links")


def align_blocks(docs: DataFrame, aligner: Aligner, id_col: str, text_col: str) -> DataFrame:
    """One row per block of texts, with all that :func:`align_tokens` needs of it."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column("text"), BLOCK_BYTES):
                block = aligner.align(texts.to_pylist())
                ids = batch.column("id").slice(done, len(texts))
                columns = {
                    "block": pa.array([number]),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays([ids])),
                    "sizes": pa.array([block.sizes.ravel().tolist()], pa.list_(pa.int64())),
                    "digests": pa.array([block.digests], pa.list_(pa.string())),
                    "pairs": pa.array([block.pairs], pa.list_(pa.int64())),
                    "counts": pa.array([block.counts], pa.list_(pa.int64())),
                    "listed": pa.array([len(block.text_pairs)]),
                    "text_pairs": pa.array([_packed(np.diff(block.text_pairs, prepend=0))], pa.binary()),
                    "text_counts": pa.array([_packed(block.text_counts)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                number, done = number + 1, done + len(texts)

    return narrow.mapInArrow(
        encode,
        f"block long, ids array<{kind}>, sizes array<long>, digests array<string>, pairs array<long>, "
        "counts array<long>, listed long, text_pairs binary, text_counts binary",
    )


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, count, best``: the links of each id pair in all blocks, and whether no other id of the
    first side is linked to its id of the second side more often."""
    links = blocks.select(F.inline(F.arrays_zip("pairs", "counts"))).withColumnsRenamed({"pairs": "pair"})
    totals = links.groupBy("pair").agg(F.sum("counts").alias("count"))
    of_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))  # at most the first vocabulary
    return totals.withColumn("best", F.col("count") == F.max("count").over(of_second))


def align_tokens(docs: DataFrame, tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of every row's text under both tokenizers.

    Columns: the id; ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``; ``n_best`` (links whose id pair
    is the most frequent of its second id) and ``count_sum`` (corpus-wide count of the pair, summed
    over the links); ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``. Special strings are plain
    text. A text that is null, empty or changed by the second tokenizer has no tokens: zeros and
    ''. Repeated rows count each, other columns are not read, and an empty table gives an empty result.
    """
    aligner = shared_aligner(Path(tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes())
    blocks = stored(align_blocks(docs, aligner, id_col, text_col), "token_alignment")
    counts = pair_counts(blocks)
    wanted = blocks.select("block", F.explode("pairs").alias("pair"))
    counted = join_minimum(wanted, counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pair", "count", "best"))).alias("known")
    )
    rows = blocks.drop("pairs", "counts").join(
        counted.select("block", F.col("known.count").alias("count"), F.col("known.best").alias("best")), "block", "left"
    )
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", *_SIZES, "n_best", "count_sum", "groups_sha256"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids, listed = row["ids"].values, row["listed"].as_py()
                totals = [np.zeros(len(ids), np.int64)] * 2
                if listed:
                    count, best = (row[c].values.to_numpy(zero_copy_only=False) for c in ("count", "best"))
                    text, pair = np.divmod(np.cumsum(_unpacked(row["text_pairs"].as_py(), listed)), len(count))
                    links = _unpacked(row["text_counts"].as_py(), listed)
                    totals = [np.zeros(len(ids), np.int64) for _ in range(2)]
                    np.add.at(totals[0], text, links * best[pair])
                    np.add.at(totals[1], text, links * count[pair])
                sizes = row["sizes"].values.to_numpy().reshape(len(_SIZES), -1)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, [*sizes, *totals]), row["digests"].values], names)

    longs = ", ".join(f"{name} long" for name in names[1:-1])
    return rows.mapInArrow(sums, f"id {kind}, {longs}, groups_sha256 string").withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of each document under the two public vocabularies correspond."""
    piece_model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    return align_tokens(read_table(spark, data_dir, "documents"), default_tokenizer(), piece_model)
