"""Nearest neighbours by inner product, through balanced posting lists.

A bounded sample of the vectors is split again and again until the parts are of equal size; their
centres name the posting lists. Every vector enters the list of its nearest centre, and vectors
near a boundary enter the lists of all centres that are almost as near. Centres are found with a
greedy walk over an in-memory graph of neighbouring centres. A query reads the lists whose centres
are within a ratio of its nearest centre's distance, and candidates are ranked by the exact
inner product of the original vectors. The most lists that it reads is a share of all lists: true
neighbours of vectors without clusters are spread over ever more lists as the table grows.

Inner products become distances by one more dimension that gives all vectors the same length.
Equal vectors are indexed once, with the smallest of their ids: more than the number of neighbours
asked for can't be returned. So a vector that very many rows share makes no crowded list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardscreen.session import stored
from cardscreen.sources.tables import read_table

NEIGHBOURS = 20
SAMPLE_ROWS = 30_000  # vectors that the centres are fitted on
LIST_ROWS = 250  # vectors wanted in a list
MAX_LISTS = 8_192  # centres, so that they always fit in a task's memory
CHUNK_ROWS = 20_000  # a longer list is searched in chunks
REPLICAS, REPLICA_RATIO = 4, 1.1
LISTS_READ, READ_RATIO = 48, 1.6
READ_SHARE = 0.1  # of all lists, read where that is more than LISTS_READ
DEGREE, FAR_LINKS, ENTRIES = 24, 8, 32


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None, :], 0)


def balanced_centres(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centres of parts made by halving the largest part until there are ``lists``. A part is cut at
    the median along the line between two centres, so halves are of equal size."""
    rng = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        two = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            upper = np.ones(len(part), dtype=bool)
            upper[np.argsort(part @ (two[1] - two[0]), kind="stable")[: len(part) // 2]] = False
            two = np.stack([part[~upper].mean(0), part[upper].mean(0)])
        parts += [part[~upper], part[upper]]
    return np.stack([p.mean(0) for p in parts])


@dataclass
class CentreGraph:
    """Centres linked to their nearest others, and to a few far ones that join separate regions."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, seed: int = 0) -> CentreGraph:
        near = min(DEGREE, len(centres) - 1)
        blocks = [
            np.argsort(squared_distances(centres[i : i + 512], centres), axis=1)[:, : near + 1]
            for i in range(0, len(centres), 512)
        ]
        far = np.random.default_rng(seed).integers(len(centres), size=(len(centres), FAR_LINKS))
        return cls(centres, np.hstack([np.concatenate(blocks), far]))

    def search(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres of each point that the walk finds, and their distances, by distance.
        All points walk at once; each step follows the links of the best centre not yet followed."""
        n, width = len(points), min(2 * wanted, len(self.centres))
        entries = np.unique(np.linspace(0, len(self.centres) - 1, ENTRIES + width).astype(int))
        seen = np.zeros((n, len(self.centres)), dtype=bool)
        seen[:, entries] = True
        pool, far = np.tile(entries, (n, 1)), squared_distances(points, self.centres[entries])
        followed = np.zeros(pool.shape, dtype=bool)
        rows = np.arange(n)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            pool, far, followed = (np.take_along_axis(x, order, 1) for x in (pool, far, followed))
            open_far = np.where(followed, np.inf, far)
            best = open_far.argmin(1)
            going = np.flatnonzero(np.isfinite(open_far[rows, best]))
            if not len(going):
                return pool[:, :wanted], np.sqrt(far[:, :wanted])
            followed[going, best[going]] = True
            new = np.full((n, self.links.shape[1]), 0)
            new[going] = self.links[pool[going, best[going]]]
            distance = np.full(new.shape, np.inf)
            delta = self.centres[new[going]] - points[going, None, :]
            distance[going] = np.where(seen[going[:, None], new[going]], np.inf, np.einsum("ijk,ijk->ij", delta, delta))
            # a centre linked twice counts once
            repeated = np.zeros(new.shape, dtype=bool)
            by_link = np.argsort(new, axis=1, kind="stable")
            same = np.diff(np.take_along_axis(new, by_link, 1), axis=1) == 0
            np.put_along_axis(repeated, by_link[:, 1:], same, 1)
            distance[repeated] = np.inf
            seen[going[:, None], new[going]] = True
            pool, far = np.hstack([pool, new]), np.hstack([far, distance])
            followed = np.hstack([followed, np.zeros(new.shape, dtype=bool)])

    def scan(self, points: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The same from the distances to all centres. A walk to a large share of the centres meets
        nearly all of them, one step at a time."""
        far = squared_distances(points, self.centres)
        found = np.argpartition(far, wanted - 1, axis=1)[:, :wanted]
        found = np.take_along_axis(found, np.argsort(np.take_along_axis(far, found, 1), axis=1, kind="stable"), 1)
        return found, np.sqrt(np.take_along_axis(far, found, 1))

    def lists(self, points: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's number and a list: centres within ``ratio`` of the nearest distance."""
        find = self.search if most <= LISTS_READ else self.scan
        found, distance = find(points, min(most, len(self.centres)))
        close = distance <= ratio * distance[:, :1] + 1e-12
        return np.nonzero(close)[0], found[close]


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """``rep, ids, vector``: each vector once, with its smallest id and its ``keep`` smallest ids. Ids
    are first gathered in parts, so that a vector shared by many rows is never in one task."""
    smallest = lambda ids: F.slice(F.array_sort(ids), 1, keep)
    part = F.pmod(F.xxhash64("id"), F.lit(1024))
    parts = rows.groupBy("vector", part.alias("part")).agg(smallest(F.collect_set("id")).alias("ids"))
    whole = parts.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"))
    return whole.select(F.col("ids")[0].alias("rep"), "ids", "vector")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_lists(wanted: int):
    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"query": [], "found": [], "score": []})
        vectors, reps, found = np.stack(held["vector"]).astype(np.float64), held["rep"].to_numpy(), []
        longest = np.linalg.norm(vectors, axis=1).max()
        for at in range(0, len(queries), 256):
            some = queries.iloc[at : at + 256]
            points = np.stack(some["vector"]).astype(np.float64)
            score = points @ vectors.T
            # All that may tie at the cut stay until they are ranked by exact score and id.
            doubt = 1e-12 * np.linalg.norm(points, axis=1) * longest
            least = np.partition(score, -min(wanted, len(reps)), axis=1)[:, -min(wanted, len(reps))] - doubt
            query, held_at = np.nonzero(score >= least[:, None])
            parts = range(0, len(query), 1 << 16)
            exact = np.concatenate([(points[query[i : i + (1 << 16)]] * vectors[held_at[i : i + (1 << 16)]]).sum(1) for i in parts])
            order = np.lexsort((reps[held_at], -exact, query))
            query, held_at, exact = query[order], held_at[order], exact[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < wanted
            found.append((some["rep"].to_numpy()[query[top]], reps[held_at[top]], exact[top]))
        query, rep, score = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"query": query, "found": rep, "score": score})

    return search


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` (a selection of ``rows``) the
    ``k`` rows of ``rows`` found with the largest inner products, its own id left out; equal scores
    rank by smaller id.

    Vectors that are null, zero, of another length than most, or hold null or non-finite numbers
    take no part, nor do rows without an id. Repeated rows count once. Other columns are not read,
    and an empty table gives an empty result. Ids are whole numbers.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col)
        finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        fit = F.col(id_col).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
        return df.where(fit).select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"))

    every = usable(rows)
    lengths = every.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return every.select(*[F.lit(0).cast(t).alias(n) for n, t in _RESULT]).limit(0)
    same_length = F.size("vector") == lengths["length"]
    distinct = stored(distinct_vectors(every.where(same_length), k + 1), "vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, longest = distinct.agg(F.count(F.lit(1)), F.sqrt(F.max(squared))).first()
    sample = distinct.select("vector").sample(min(1.0, SAMPLE_ROWS / n), seed=1).limit(2 * SAMPLE_ROWS).toArrow()["vector"]
    sample = sample.combine_chunks() if len(sample) else distinct.select("vector").limit(1).toArrow()["vector"].combine_chunks()

    def level(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]])

    def as_query(vectors: np.ndarray) -> np.ndarray:
        length = np.sqrt((vectors**2).sum(1))[:, None]
        return np.hstack([vectors / length * longest, np.zeros((len(vectors), 1))])

    graph = CentreGraph.build(balanced_centres(level(_matrix(sample)), max(1, min(MAX_LISTS, n // LIST_ROWS))))

    def assign(prepare, most: int, ratio: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    row, lists = graph.lists(prepare(_matrix(part.column("vector"))), most, ratio)
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *taken.columns], ["list", "rep", "vector"])

        return run

    schema = "list int, rep long, vector array<double>"
    narrow = distinct.select("rep", "vector")
    held = stored(narrow.mapInArrow(assign(level, REPLICAS, REPLICA_RATIO), schema), "posting_lists")
    chunks = [1] * len(graph.centres)
    for r in held.groupBy("list").count().where(F.col("count") > CHUNK_ROWS).collect():  # MAX_LISTS at most
        chunks[r["list"]] = -(-r["count"] // CHUNK_ROWS)
    in_chunks = F.array(*map(F.lit, chunks))[F.col("list")] if max(chunks) > 1 else F.lit(1)
    held = held.withColumn("chunk", F.pmod(F.xxhash64("rep"), in_chunks).cast("int"))

    asking = usable(queries).where(same_length).distinct().join(narrow, "vector").select("id", "rep")
    asking = stored(asking, "vector_queries")
    asked = narrow.join(asking.select("rep").distinct(), "rep")
    most_read = max(LISTS_READ, int(np.ceil(READ_SHARE * len(graph.centres))))
    sent = asked.select("rep", "vector").mapInArrow(assign(as_query, most_read, READ_RATIO), schema)
    sent = sent.withColumn("chunk", F.explode(F.sequence(F.lit(0), in_chunks - 1)))
    found = (
        sent.groupBy("list", "chunk")
        .cogroup(held.groupBy("list", "chunk"))
        .applyInPandas(_search_lists(k + 1), "query long, found long, score double")
        .groupBy("query", "found").agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ids = found.join(distinct.select(F.col("rep").alias("found"), "ids"), "found")
    near = ids.groupBy("query").agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("s"), i.alias("i"))))).alias("near"))
    near = near.select("query", F.slice(F.array_sort("near"), 1, k + 1).alias("near"))
    ranked = asking.join(near, asking["rep"] == near["query"]).select(
        F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x["i"] != F.col("id")), 1, k).alias("near")
    )
    return ranked.select("query_id", F.posexplode("near").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.i").alias("vec_id"), (-F.col("x.s")).alias("score")
    )


_RESULT = (("query_id", "long"), ("rank", "int"), ("vec_id", "long"), ("score", "double"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))
