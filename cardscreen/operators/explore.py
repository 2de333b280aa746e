"""Exploration helpers: match flags, ordered previews and slices, row ids.

Ordered operations always take an order key: results never depend on scan
order.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscreen.operators.joins import join_totals


def project_match_flag(df: DataFrame, column: str, literal: str | None, keep: Sequence[str] = ()) -> DataFrame:
    """One named column as ``value`` and whether it equals ``literal`` exactly
    (NULL matches only a NULL literal). No row is dropped."""
    value = F.col(column)
    return df.select(*keep, value.alias("value"), value.eqNullSafe(F.lit(literal)).alias("matches"))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


def assign_row_ids(df: DataFrame, order: str | Sequence[str], name: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 by ``order`` without a one-partition sort.

    Rows are range-partitioned and sorted within partitions, written to the
    shared checkpoint folder (which fixes the partitioning and cuts lineage),
    counted per partition, and numbered by partition offset plus position.
    Only one count per partition reaches the Spark driver.
    """
    keys = [order] if isinstance(order, str) else list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    counts = ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    if not counts:
        return ranged.withColumn(name, F.lit(None).cast("long"))
    sizes = {row["p"]: row["count"] for row in counts}
    offsets = [0, *itertools.accumulate(sizes.get(p, 0) for p in range(max(sizes)))]
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ranged.withColumn(name, (F.get(F.lit(offsets), pid) + position).cast("long"))


BLOCK = 1 << 15  # numbers that one bitmap holds


def _blocks(df: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """``n``, how many different values ``number`` has, per ``keys`` and block of values.

    Values are marked as bits, so copies count once and a task sends one bitmap for up to 32,768 rows.
    """
    seen = F.bitmap_construct_agg(F.pmod(F.col(number), F.lit(BLOCK)))
    return df.groupBy(*keys, F.floor(F.col(number) / BLOCK).alias("block")).agg(F.bitmap_count(seen).alias("n"))


def count_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n``, the number of different records per ``keys``, however many copies ``df`` has of each;
    no row for an empty table."""
    blocks = _blocks(df, [*keys, "topic", "kafka_partition"], "msg_offset")
    return blocks.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") > 0)


def slice_rows(df: DataFrame, order: Sequence[str], i: int, n: int = 1) -> DataFrame:
    """Rows at positions i..i+n-1 (from 0) of ``order``.

    ``order`` ends in a whole number, and rows that agree in all of it are copies, which count once.
    Rows are first counted per range of that number. Only the ranges that hold the positions are then
    read again and sorted; as they are ranges of the columns themselves, the scan can skip the rest.
    """
    if i < 0 or n < 0:
        raise ValueError("i and n must not be negative")
    *major, number = order
    blocks = _blocks(df, major, number)
    before = Window.orderBy(*major).rowsBetween(Window.unboundedPreceding, -1)
    groups = blocks.groupBy(*major).agg(F.sum("n").alias("size"))
    groups = groups.select(*major, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*major).orderBy("block")
    placed = join_totals(blocks.withColumn("end", F.sum("n").over(within)), groups, major).withColumn(
        "end", F.col("start") + F.col("end")
    )
    wanted = placed.where((F.col("end") > i) & (F.col("end") - F.col("n") < i + n))
    place = F.struct(*major, "block")
    bounds = wanted.agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min(F.col("end") - F.col("n")).alias("skipped")
    ).first()
    if bounds.first is None:
        return df.limit(0)
    first, last = bounds.first, bounds.last
    held = F.lit(True)
    for column in major:
        held &= F.col(column).between(first[column], last[column])
        if first[column] != last[column]:
            break
    else:
        held &= F.col(number).between(first.block * BLOCK, last.block * BLOCK + BLOCK - 1)
    own_place = F.struct(*major, F.floor(F.col(number) / BLOCK).alias("block"))
    low, high = (F.struct(*[F.lit(v).alias(c) for c, v in b.asDict().items()]) for b in (first, last))
    rows = df.where(held & (own_place >= low) & (own_place <= high)).distinct()
    numbered = assign_row_ids(rows, order, "_pos").withColumn("_pos", F.col("_pos") + bounds.skipped)
    return numbered.where(F.col("_pos").between(i, i + n - 1)).drop("_pos")
