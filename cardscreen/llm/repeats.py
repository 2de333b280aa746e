"""Passages that occur more than once in a corpus, found with a sparse suffix array.

A byte is removed if a string of ``length`` bytes that covers it also starts somewhere else. Sorting
the suffixes at every byte would cost many times the corpus, so suffixes start at anchors only: the
bytes where a hash of the next few bytes is least within some window. The choice depends on the
window's content alone, so every copy of a string has its anchors in the same places.

Texts that occur more than once are found by a digest and enter the comparison once.

1. Anchors whose next ``length / 2`` bytes occur once in the corpus can't lie in a repeated string.
2. Each task sorts the suffixes of its other anchors and sends them as front-coded runs: only what
   differs from the suffix before is written out.
3. Runs that may share prefixes meet in one task, which merges them with a loser tree. The tree keeps
   the length of the prefix that each run's next suffix shares with the last one put out, and never
   compares those bytes again.
4. In sorted order, suffixes that share a prefix are neighbours. Around each anchor, a string that
   starts some bytes before it is repeated if neighbours share the rest of it after the anchor, and
   the bytes before the anchor are the same as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardscreen.session import stored
from cardscreen.sources.tables import read_table

LENGTH = 200
HASHED = 16  # bytes that choose an anchor
SEGMENT = 1 << 19  # bytes searched for anchors at a time
RUN_ROWS = 20_000  # suffixes sorted at a time
BUCKET_ROWS = 50_000  # suffixes wanted in a merge
MIXER = np.uint64(0x9E3779B97F4A7C15)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Places in ``data`` where the hash of the next bytes is least in some ``window`` places."""
    found, overlap = [], 2 * window + HASHED
    for at in range(0, max(1, len(data) - overlap), SEGMENT):
        h = data[at : at + SEGMENT + overlap].astype(np.uint64)
        width, base = 1, int(MIXER)
        while width < HASHED and len(h) > width:
            h = h[:-width] * np.uint64(base) + h[width:]
            width, base = 2 * width, base * base % 2**64
        h = (h ^ (h >> np.uint64(31))) * MIXER
        if len(h) < window:
            continue
        least = _slide(h, window, np.minimum)
        edge = np.zeros(window - 1, dtype=np.uint64)
        best = _slide(np.concatenate([edge, least, edge]), window, np.maximum)
        found.append(np.flatnonzero(best == h) + at)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each begins and the last ends."""
    lengths = [0 if t is None else len(t) for t in texts.to_pylist()]
    return np.frombuffer(b"".join(t or b"" for t in texts.to_pylist()), dtype=np.uint8), np.r_[0, np.cumsum(lengths)]


def _around(data: np.ndarray, places: np.ndarray, before: int, after: int) -> np.ndarray:
    """A row of bytes around each place; zeros beyond the data."""
    padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(after, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, before + after)[places]


def _prefix_keys(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), dtype=np.uint8)
    padded[:, : rows.shape[1]] = rows
    key = np.zeros(len(rows), dtype=np.uint64)
    for word in padded.view(np.uint64).T:
        key = (key ^ word) * MIXER
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def anchor_keys(docs: DataFrame, length: int) -> DataFrame:
    """``id, place, key, met`` of every anchor that at least half of ``length`` bytes follow. The sum of
    ``met`` over a key is the number of its anchors, but for anchors that a task has met with the same
    key before: these count twice under a key of their own, so that a passage found
    everywhere sends one row a batch to the task that counts its key."""
    half = length // 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_places, all_keys = [], [], []
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data, starts = _flat(part.column("data"))
                places = anchors(data, half)
                doc = np.searchsorted(starts, places, side="right") - 1
                inside = starts[doc + 1] - places > half
                places, doc = places[inside], doc[inside]
                ids.append(part.column("id").to_numpy()[doc])
                all_places.append(places - starts[doc])
                all_keys += [_prefix_keys(_around(data, places[i : i + 20_000], 0, half)) for i in range(0, len(places), 20_000)]
            if not all_keys:
                continue
            own_ids, places, keys = np.concatenate(ids), np.concatenate(all_places), np.concatenate(all_keys)
            _, first, kind, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            met, again = counts[kind], np.ones(len(keys), dtype=bool)
            again[first] = False
            keys[again] = _prefix_keys(np.stack([own_ids[again], places[again]], axis=1).astype(np.int64).view(np.uint8))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (own_ids, places, keys, met))), ["id", "place", "key", "met"])

    return docs.mapInArrow(read, "id long, place long, key long, met long")


def front_coded_runs(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Sorted runs of the suffixes at ``places``, by ``bucket``. ``shared`` holds the length of the prefix
    that a suffix shares with the one before, ``rest`` what follows it, ``before`` the bytes
    before the anchor, and ``about`` the row's id, the place, and the bytes of the text on its two sides.
    Negative buckets have in ``about`` the id and the range of starts of strings found repeated already."""
    half = length // 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = _flat(batch.column("data"))
            counts = np.array([len(p) for p in batch.column("places").to_pylist()])
            doc = np.repeat(np.arange(batch.num_rows), counts)
            places = batch.column("places").flatten().to_numpy() + starts[doc]
            ids = batch.column("id").to_numpy()[doc]
            for at in range(0, len(places), RUN_ROWS):
                here, own = places[at : at + RUN_ROWS], doc[at : at + RUN_ROWS]
                rows = _around(data, here, half, length)
                left, right = np.minimum(here - starts[own], half - 1), np.minimum(starts[own + 1] - here, length)
                own_ids, own_places = ids[at : at + RUN_ROWS], here - starts[own]
                # what is met twice here, with all that matters around it, is repeated for certain:
                # it is settled now, and one of its kind goes on to meet other tasks' suffixes
                edges = np.stack([left, right], axis=1).astype(np.uint8)
                _, kept, kind, met = np.unique(_prefix_keys(np.hstack([rows, edges])), return_index=True, return_inverse=True, return_counts=True)
                low, high = own_places - left, own_places - np.maximum(length - right, 0)
                sure = (met[kind] > 1) & (low <= high)
                settled = np.stack([own_ids[sure], low[sure], high[sure]], axis=1).astype(np.int64)
                rows, left, right, own_ids, own_places = (x[kept] for x in (rows, left, right, own_ids, own_places))
                suffixes, keys = rows[:, half:], _prefix_keys(rows[:, half : 2 * half])
                bucket = keys.view(np.uint64) % np.uint64(buckets)
                texts = np.ascontiguousarray(suffixes).view(f"V{length}").ravel().tolist()
                order = np.array(sorted(range(len(texts)), key=lambda i: (bucket[i], texts[i])), dtype=np.int64)
                about = np.stack([own_ids, own_places, left, right], axis=1)[order].astype(np.int64)
                suffixes, before, bucket = suffixes[order], rows[order, :half], bucket[order].astype(np.int64)
                edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(order)]
                out = [(-1 - TaskContext.get().partitionId(), b"", b"", b"", settled.tobytes())]
                for a, b in zip(edges, edges[1:]):
                    differ = suffixes[a + 1 : b] != suffixes[a : b - 1]
                    shared = np.r_[0, np.where(differ.any(1), differ.argmax(1), length)].astype(np.int16)
                    rest = suffixes[a:b][np.arange(length) >= shared[:, None]]
                    out.append((int(bucket[a]), shared.tobytes(), rest.tobytes(), before[a:b].tobytes(), about[a:b].tobytes()))
                types = [pa.int64()] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], ["bucket", "shared", "rest", "before", "about"])

    return docs.mapInArrow(read, "bucket long, shared binary, rest binary, before binary, about binary")


class LoserTree:
    """Merges sorted runs of texts of one length, given as (shared prefix length, rest) pairs."""

    def __init__(self, runs: Sequence[Iterator[tuple[int, bytes]]], length: int):
        self.runs, self.length = runs, length
        self.text: list[bytes | None] = [b""] * len(runs)
        self.known = [0] * len(runs)  # prefix shared with the text put out last
        for i in range(len(runs)):
            self._advance(i)
            self.known[i] = 0

    def _advance(self, i: int) -> None:
        shared, rest = next(self.runs[i], (0, None))
        self.text[i] = None if rest is None else self.text[i][:shared] + rest
        self.known[i] = shared

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser. The one that shares more with the last text put out comes first; only
        if both share as much are the bytes after that compared."""
        x, y, known = self.text[a], self.text[b], self.known
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        differ = int.from_bytes(x[at:], "big") ^ int.from_bytes(y[at:], "big")
        shared = self.length - (differ.bit_length() + 7) // 8
        winner, loser = (b, a) if differ and y[shared] < x[shared] else (a, b)
        known[loser] = shared
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """The run of each text in merged order, and the prefix that it shares with the text before."""
        k = len(self.runs)
        losers, winners = [0] * k, [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            winners[node], losers[node] = self._play(winners[2 * node], winners[2 * node + 1])
        top = winners[1] if k > 1 else 0
        while self.text[top] is not None:
            yield top, self.known[top]
            self._advance(top)
            node = (top + k) // 2
            while node:
                top, losers[node] = self._play(top, losers[node])
                node //= 2


def _repeated_starts(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """``id, low, high``: ranges of places where a repeated string starts."""
    half = length // 2
    if runs["bucket"].iloc[0] < 0:
        return pd.DataFrame(np.frombuffer(b"".join(runs["about"]), np.int64).reshape(-1, 3), columns=["id", "low", "high"])

    def texts(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
        at = 0
        for n in np.frombuffer(shared, np.int16).tolist():
            yield n, rest[at : at + length - n]
            at += length - n

    tree = LoserTree([texts(s, r) for s, r in zip(runs["shared"], runs["rest"])], length)
    run, shared = np.array(list(tree), dtype=np.int64).T
    order = np.argsort(np.argsort(run, kind="stable"), kind="stable")  # runs lie end to end in their own order
    before = np.frombuffer(b"".join(runs["before"]), np.uint8).reshape(-1, half)[order]
    ids, places, left, right = np.frombuffer(b"".join(runs["about"]), np.int64).reshape(-1, 4)[order].T
    same = np.zeros(len(order), dtype=np.uint64)  # of the bytes just before the anchor
    found = []
    alike = shared > half
    near = np.flatnonzero(alike | np.r_[alike[1:], False])
    shared, before, ids, places, left, right, same = (x[near] for x in (shared, before, ids, places, left, right, same))
    for back in range(half):
        if back:
            same = (same ^ (before[:, half - back] + np.uint64(1))) * MIXER
            same ^= same >> np.uint64(29)
        group = np.cumsum(shared < length - back).astype(np.uint64)
        fits = np.flatnonzero((left >= back) & (right >= length - back))
        key = (same[fits] ^ (group[fits] * MIXER)) * MIXER
        by_key = np.argsort(key, kind="stable")
        equal = np.diff(key[by_key]) == 0
        twice = np.r_[False, equal] | np.r_[equal, False] if len(fits) else np.zeros(0, bool)
        at = fits[by_key[twice]]
        found.append((ids[at], places[at] - back))
    ids, starts = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    opens = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(starts) > 1)]) if len(ids) else np.zeros(0, np.int64)
    closes = np.r_[opens[1:], len(ids)] - 1 if len(ids) else opens
    return pd.DataFrame({"id": ids[opens], "low": starts[opens], "high": starts[closes]})


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row: ``kept`` is the text's UTF-8 bytes without
    those that a string of ``length`` bytes covers which also starts elsewhere, in the same or in
    another text; ``n_spans`` counts the runs removed. Strings are judged on the input.

    A null text is empty. Repeated rows are copies of each other, so all of their text goes if it is
    long enough; rows with one id are taken to have one text. A row without an id is returned as it
    is. Other columns are not read, and an empty table gives an empty result. Ids are whole numbers.
    """
    data = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    named = data.where(F.col("id").isNotNull() & (F.length("data") >= length))
    # a text that occurs twice goes as a whole; one of its copies stands for all when others are compared
    alike = Window.partitionBy("digest")
    digests = named.select("id", F.length("data").alias("bytes"), F.md5("data").alias("digest"))
    copies = digests.select("id", "bytes", F.count(F.lit(1)).over(alike).alias("times"), F.min("id").over(alike).alias("first"))
    copies = stored(copies.where("times > 1").select("id", "bytes", "first").distinct(), "text_copies")
    times = F.sum("met").over(Window.partitionBy("key"))
    shared = anchor_keys(named, length).withColumn("times", times).where("times > 1")
    shared = shared.join(copies.where("id != first"), "id", "left_anti")
    places = stored(shared.groupBy("id").agg(F.collect_set("place").alias("places")), "repeat_anchors")
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    runs = front_coded_runs(named.join(places, "id"), length, max(1, -(-total // BUCKET_ROWS)))
    schema = "id long, low long, high long"
    ranges = runs.groupBy("bucket").applyInPandas(lambda rows: _repeated_starts(rows, length), schema)
    whole = copies.select("id", F.lit(0).cast("long").alias("low"), (F.col("bytes") - length).cast("long").alias("high"))
    of_row = ranges.union(whole).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("data").to_pylist(), batch.column("ranges").to_pylist()):
                change = np.zeros(len(text) + 1, dtype=np.int64)
                for r in found or ():
                    change[r["low"]] += 1
                    change[r["high"] + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            types = [pa.int64()] * 3 + [pa.binary()]
            arrays = [pa.array(v, t) for v, t in zip(zip(*rows) if rows else [[]] * 4, types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    done = data.join(of_row, "id", "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 200 bytes or more found elsewhere, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
