"""Order-preserving packing of documents into training sequences of a fixed length.

Documents stay in table order, as one stream of token ids. Dynamic programming chooses where the
stream is cut: every sequence takes at most ``window`` ids, and the sum of padding and of
penalties for cutting a document is least. Cuts lie at document ends (free), sentence ends
(cheap) or, inside long sentences, at regular places (dear). Since padding is linear in the cut
before, the best earlier cut within reach is the front of a monotone queue, so each candidate
costs constant time.

Each task packs the rows that it reads, and holds only one stretch of the stream at a time:
nothing is shuffled, and a very long document simply runs through several stretches.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm.bpe import BytePairEncoder
from cardscreen.llm.token_counts import default_tokenizer, load_encoder
from cardscreen.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
STRETCH = 1 << 20  # ids planned at a time
SENTENCE_CUT, INNER_CUT = 6, 40  # penalties, in ids of padding
SEQUENCE_COST = 64  # keeps short unpadded sequences from replacing full ones
INNER_STEP = 128  # ids between places for a cut inside a long sentence
UNPADDED_FROM = 64  # lengths that are a power of two need no padding; shorter ones are not sought


def sentence_enders(encoder: BytePairEncoder) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    marks = pa.array([".", "!", "?", "\n", "\n\n", ".\n", "...", "!!", " .", '."'])
    ends = np.zeros(encoder.size, dtype=bool)
    for ids in encoder.encode(marks):
        if len(ids) == 1:
            ends[ids] = True
    return ends


def candidate_cuts(ends_sentence: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places where the stream may be cut, 0 and its end included, and their penalties."""
    sentence = np.flatnonzero(ends_sentence) + 1
    soft = np.unique(np.concatenate([[0, len(ends_sentence)], document_ends, sentence]))
    gaps = np.diff(soft)
    steps = (gaps - 1) // INNER_STEP
    within = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    inner = np.repeat(soft[:-1], steps) + within * INNER_STEP
    places = np.concatenate([soft, inner])
    penalty = np.concatenate([np.full(len(soft), SENTENCE_CUT), np.full(len(inner), INNER_CUT)])
    order = np.argsort(places, kind="stable")
    places, penalty = places[order], penalty[order]
    penalty[np.searchsorted(places, document_ends)] = 0
    return places, penalty


def choose_cuts(places: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Indexes of the places that cut the stream at the least cost, first and last included."""
    unpadded: dict[int, list[int]] = {}
    length = UNPADDED_FROM
    while length < window:
        before = np.minimum(np.searchsorted(places, places - length), len(places) - 1)
        for j in np.flatnonzero(places[before] == places - length).tolist():
            unpadded.setdefault(j, []).append(int(before[j]))
        length *= 2
    at, fee = places.tolist(), penalty.tolist()
    cost, came = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost + place, index) of earlier cuts, best first; ties to the earlier
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        key, i = queue[0]
        best = key + window - here
        if j in unpadded:
            for k in unpadded[j]:
                if cost[k] < best:
                    best, i = cost[k], k
        cost[j], came[j] = best + fee[j] + SEQUENCE_COST, i
        key = cost[j] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """The unpacked rest of one task's documents, and the number of its next sequence."""

    def __init__(self, enders: np.ndarray, window: int, first_sequence: int, with_ids: bool):
        self.enders, self.window, self.sequence, self.with_ids = enders, window, first_sequence, with_ids
        self.parts: list[np.ndarray] = []
        self.docs: list[tuple[object, int, int]] = []  # row id, ids already packed, ids in all
        self.size = 0

    def add(self, row_id: object, ids: np.ndarray) -> None:
        whole = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
        self.parts.append(whole)
        self.docs.append((row_id, 0, len(whole)))
        self.size += len(whole)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the sequences that are settled: all of them, or those that end well before
        the end of what has been read."""
        stream = np.concatenate(self.parts)
        ends = np.cumsum([total - done for _, done, total in self.docs])
        places, penalty = candidate_cuts(self.enders[stream], ends)
        cuts = places[choose_cuts(places, penalty, self.window)]
        if not last:
            cuts = cuts[cuts <= len(stream) - 4 * self.window]
        packed = int(cuts[-1])
        edges = np.union1d(cuts, ends[ends <= packed])
        begins, stops = edges[:-1], edges[1:]
        sequence = np.searchsorted(cuts, begins, side="right") - 1
        doc = np.searchsorted(ends, begins, side="right")
        offset = begins - cuts[sequence]
        raw = memoryview(stream).cast("B")
        doc_begins = ends - [total for _, _, total in self.docs]
        for a, b, s, d, o in zip(*(x.tolist() for x in (begins, stops, sequence, doc, offset))):
            row_id, _, total = self.docs[d]
            piece = (row_id, a - int(doc_begins[d]), b - a, zlib.crc32(raw[4 * a : 4 * b]), total, self.sequence + s, o)
            yield (*piece, stream[a:b]) if self.with_ids else piece
        self.sequence += len(cuts) - 1
        kept = int(np.searchsorted(ends, packed, side="right"))
        self.docs = [
            (row_id, max(done, total - int(end - packed)), total)
            for (row_id, done, total), end in zip(self.docs[kept:], ends[kept:])
        ]
        self.parts, self.size = [stream[packed:]], len(stream) - packed


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` ids.

    Columns: the row's id, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (with
    the closing id 1), ``sequence_id``, ``offset`` (place in the sequence) and, if ``with_ids``,
    ``ids``. Each id of each row lies in exactly one piece. A null or empty text is the closing id
    alone, repeated rows are packed each by themselves, other columns are not read, and an empty
    table gives an empty result. Sequence ids are unique, not consecutive.
    """
    encoder = load_encoder(tokenizer)
    enders = sentence_enders(encoder)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        stream, id_type = _Stream(enders, window, task << 33, with_ids), None

        def as_batch(last: bool) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 6, *[pa.list_(pa.int32())] * with_ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*stream.pack(last)), types)], names
            )

        for batch in batches:
            id_type = batch.schema.field("id").type
            for row_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"))):
                stream.add(row_id, ids)
                if stream.size >= STRETCH:
                    yield as_batch(last=False)
        if stream.size:
            yield as_batch(last=True)

    schema = f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", ids array<int>" * with_ids
    return narrow.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 2,048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
