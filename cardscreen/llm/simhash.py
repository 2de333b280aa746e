"""Near copies by SimHash: fingerprints of 64 bits, linked when few bits differ.

Every pair of distinct fingerprints is compared exactly, tile against tile, with numpy
exclusive-or and bit counts. Two fingerprints whose numbers of set bits differ by more than the
radius cannot be that close, so tiles hold fingerprints of one population count and only tiles
with near counts meet. In large tables the bits of each half or quarter are counted by themselves,
and tiles meet only if the differences of these counts add up to no more than the radius.

Exact copies share a fingerprint and enter the comparison once. A tile pair does not return its
links, which could be all pairs of a large group of near copies, but links each fingerprint to one
root of its group within the pair; the groups are then joined as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cardscreen.operators.components import connected_components, join_minimum
from cardscreen.session import stored
from cardscreen.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE = 1 << 15  # fingerprints; two tiles and their comparison take a few MB
BLOCK = 1 << 20  # comparisons made at once


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are
    lower-cased (A-Z) runs of characters other than ASCII white space; fewer words than a shingle
    holds make one shingle, and no words give 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans]), dtype=np.uint8)
    hashes, counts = hashes.reshape(n, 8), np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, bits`` (the fingerprint as a signed long) for every row; a null text counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text or "", shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(read, f"id {narrow.schema['id'].dataType.simpleString()}, bits long")


def link_tiles(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Members and roots of the groups that links between two tiles form."""
    nodes = np.unique(np.concatenate([left, right]))
    group, parent = np.arange(len(nodes)), np.arange(len(nodes))
    of_left, of_right = np.searchsorted(nodes, left), np.searchsorted(nodes, right)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows, itself = max(1, BLOCK // max(1, len(right))), int(left is right)
    for at in range(0, len(left), rows):
        near = np.bitwise_count(left[at : at + rows, None] ^ right[None, :]) <= max_bits
        for i in np.flatnonzero(near.sum(axis=1) > itself).tolist():
            linked = np.append(of_right[near[i]], of_left[at + i])
            met = np.unique(group[linked])
            if len(met) > 1:
                roots = [root(x) for x in met.tolist()]
                parent[roots] = min(roots)
            group[linked] = root(int(met[0]))
    roots = np.array([root(int(x)) for x in group], dtype=np.int64)
    linked = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[linked], nodes[roots[linked]]


def _compare(pair: pd.DataFrame) -> pd.DataFrame:
    bits, tile, max_bits = pair["bits"].to_numpy().view(np.uint64), pair["tile"].to_numpy(), int(pair["radius"].iloc[0])
    first = tile == tile.min()
    left = bits[first]
    members, roots = link_tiles(left, left if first.all() else bits[~first], max_bits)
    return pd.DataFrame({"u": members.view(np.int64), "v": roots.view(np.int64)})


def _part_counts(bits: Column, parts: int, base: int) -> Column:
    """The numbers of set bits in equal parts of a fingerprint, as digits of one number."""
    width = 64 // parts
    part = lambda i: F.bit_count(F.shiftrightunsigned(F.shiftleft(bits, 64 - width * (i + 1)), 64 - width))
    return sum((part(i) * base**i for i in range(1, parts)), part(0)).cast("int")


def _steps(parts: int, max_bits: int) -> list[tuple[int, ...]]:
    """By how much the parts' counts of two fingerprints within ``max_bits`` can differ."""
    every = product(range(-max_bits, max_bits + 1), repeat=parts)
    return [step for step in every if sum(map(abs, step)) <= max_bits]


def choose_cells(sizes: dict[int, int], max_bits: int, tile_rows: int) -> tuple[int, dict[int, int]]:
    """Into how many parts to cut fingerprints (1, 2 or 4), and the number of fingerprints by the parts'
    counts. ``sizes`` has the numbers for four parts. Finer parts let each fingerprint skip more
    of the others, but it meets more groups of them: the choice sends the fewest copies."""
    base, best = 17 + max_bits, None
    grid = np.zeros([17 + max_bits] * 4, dtype=np.int64)
    for cell, n in sizes.items():
        grid[tuple(cell // base**i % base for i in range(4))] = n
    at = np.argwhere(grid)
    for parts in (1, 2, 4):
        digits = at.reshape(len(at), parts, 4 // parts).sum(axis=2)
        counts = np.zeros([64 // parts + 1 + max_bits] * parts, dtype=np.int64)
        np.add.at(counts, tuple(digits.T), grid[tuple(at.T)])
        tiles = -(-counts // tile_rows)
        # counts end with ``max_bits`` empty places, which take in what a step moves past an edge
        copies = sum(int((counts * np.roll(tiles, step, tuple(range(parts)))).sum()) for step in _steps(parts, max_bits))
        if best is None or copies < best[0]:
            places = np.argwhere(counts)
            codes = places @ np.array([counts.shape[0] ** i for i in range(parts)])
            best = copies, parts, dict(zip(codes.tolist(), counts[tuple(places.T)].tolist()))
    return best[1:]


def tile_pairs(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE) -> DataFrame:
    """Each fingerprint once for every tile that its own tile must be compared with: ``bits, tile`` and
    the pair of tiles ``a, b``."""
    finest = distinct.select(_part_counts(F.col("bits"), 4, 17 + max_bits).alias("cell"))
    sizes = {r["cell"]: r["count"] for r in finest.groupBy("cell").count().collect()}  # 17**4 at most
    parts, cells = choose_cells(sizes, max_bits, tile_rows)
    base = 64 // parts + 1 + max_bits
    ends = np.cumsum([0] + [-(-n // tile_rows) for n in cells.values()]).tolist()
    table = distinct.sparkSession.createDataFrame(
        list(zip(cells, ends, ends[1:])) or [(-1, 0, 1)], "cell int, start int, end int"
    )
    steps = F.array(*[F.lit(sum(d * base**i for i, d in enumerate(step))) for step in _steps(parts, max_bits)])
    own = distinct.select("bits", _part_counts(F.col("bits"), parts, base).alias("cell")).join(F.broadcast(table), "cell")
    tile = F.col("start") + F.pmod(F.xxhash64("bits"), F.col("end") - F.col("start")).cast("int")
    near = own.select("bits", tile.alias("tile"), "cell", F.explode(steps).alias("step"))
    near = near.select("bits", "tile", (F.col("cell") + F.col("step")).alias("cell")).join(F.broadcast(table), "cell")
    met = near.select("bits", "tile", F.explode(F.sequence("start", F.col("end") - 1)).alias("other"))
    return met.select("bits", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE) -> DataFrame:
    """Edges ``u, v`` that join all fingerprints within ``max_bits`` of each other into groups.
    ``distinct`` has each fingerprint once, in column ``bits``."""
    pairs = tile_pairs(distinct, max_bits, tile_rows).withColumn("radius", F.lit(max_bits))
    return pairs.groupBy("a", "b").applyInPandas(_compare, "u long, v long")


def near_copy_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Rows are linked when their fingerprints differ in ``max_bits`` bits or fewer, and
    ``component_id`` is the smallest id that links lead to, the row's own included. Null, empty
    and blank texts have fingerprint 0. Repeated rows link like any others, null ids never name a
    group that has other ids, other columns are not read, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("u", "bits")
    rooted = distinct.join(groups, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = join_minimum(rooted, names, "root").select("bits", "component_id")
    return join_minimum(prints, named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest id stays.
    Of several rows with that same id one stays; rows without an id all stay."""
    groups = near_copy_groups(docs, shingle_words, max_bits, id_col, text_col).where(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.min("component_id").alias("least"), F.count(F.lit(1)).alias("rows"))
    again = (F.col(id_col) == F.col("least")) & (F.col("rows") > 1)
    # only ids whose rows don't simply stay: few enough to be broadcast unless copies abound
    changed = ids.where(again | (F.col(id_col) != F.col("least"))).select(id_col, again.alias("again"))
    changed = stored(changed.coalesce(8), "near_copies")
    single = docs.join(changed.select(id_col), id_col, "left_anti").select(*docs.columns)
    again = changed.where("again").select(id_col)
    if again.isEmpty():
        return single
    return single.unionByName(docs.join(again, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col]))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of each document."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
