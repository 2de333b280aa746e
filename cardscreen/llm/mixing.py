"""Mixing sources to target weights along a curriculum.

Each source gets a share of all words by its weight, up to a number of repeats of its documents.
Its weight also changes over the training run: the schedule's integral says how many of the
source's words have been asked for by any time. Inverting that demand gives every document the
time at which the run reaches it, and a range sort by time puts the documents in training order.

A document's place within its source is a running sum in hash order. Sources can hold a large part
of all rows, so the sum is taken within ranges of the hash and carried over from a small table with
one row per source and range. All this works on narrow rows of a place and a number of words; the
texts are joined to the finished plan once and sorted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardscreen.llm.columns import own_names
from cardscreen.session import stored
from cardscreen.sources.tables import read_table

MAX_REPEATS = 3
RANGE_ROWS = 20_000  # rows in a range of the hash, over all sources
WORD_BREAK = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """A source's weight in the mix, and how its rate runs from ``begin`` to ``end`` of training
    (only their ratio counts)."""

    weight: float
    begin: float = 1.0
    end: float = 1.0


# Given to the sources in order of their names, again and again.
CURRICULUM = (Schedule(5, 1.5, 0.5), Schedule(2), Schedule(1, 0.5, 1.5))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_BREAK))).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], max_repeats: int) -> DataFrame:
    """Adds ``target, begin, end`` to a table with one row per source, ``_source, source_size``.

    All targets together are the sum of the sizes. A source is limited to ``max_repeats`` times
    its size, and what it can't take goes to the others by weight: the others then have the same
    ``level`` of words per weight, which the running sums over sources, fullest last, find.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    of = lambda field: F.array(*[F.lit(float(getattr(s, field))) for s in schedules])[F.pmod("_number", F.lit(len(schedules)))]
    weighed = sizes.withColumn("_number", F.row_number().over(by_name) - 1).select(
        "*", of("weight").alias("_weight"), of("begin").alias("begin"), of("end").alias("end"),
        (max_repeats * F.col("source_size")).cast("double").alias("_most"),
    )
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), "_number")
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum("_most").over(by_room) + F.col("_most")) / F.sum("_weight").over(onward)
    levelled = weighed.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct("_number", "_level"))
    first = F.first(fits, ignorenulls=True).over(everything)["_level"]
    target = F.least(F.col("_most"), F.coalesce(first, F.lit(0.0)) * F.col("_weight"))
    return levelled.select("_source", "source_size", target.alias("target"), "begin", "end")


def plan_mix(
    docs: DataFrame,
    schedules: Sequence[Schedule] = CURRICULUM,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes at each place of each source: ``_source, _place, _plan``, where ``_plan``
    holds ``source_size``, ``target`` and ``copies``, an array with the ``share`` of the words
    there and the ``time`` (0 to 1) for each time that the mix takes them."""
    rows = docs.select(
        F.col(source_col).alias("_source"), document_place(id_col, text_col).alias("_place"), word_count(F.col(text_col)).alias("_size")
    )
    places = stored(rows.groupBy("_source", "_place").agg(F.sum("_size").alias("_words")), "mixing_places")
    ranges = max(1, -(-places.count() // RANGE_ROWS))
    places = places.withColumn("_range", F.floor((F.col("_place") / F.lit(2.0**64) + 0.5) * ranges))
    sums = stored(places.groupBy("_source", "_range").agg(F.sum("_words").alias("_words")), "mixing_ranges")
    sizes = sums.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, schedules, max_repeats)
    earlier = Window.partitionBy("_source").orderBy("_range")
    carried = sums.withColumn("_carried", F.sum("_words").over(earlier) - F.col("_words"))
    carried = carried.join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
    carried = carried.select(
        F.col("_source").alias("_s"), F.col("_range").alias("_r"), "_carried", "source_size", "target", "begin", "end"
    )

    in_order = Window.partitionBy("_source", "_range").orderBy("_place")
    before = F.sum("_words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_words")
    placed = places.withColumn("_before", before).join(
        carried, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))
    )

    def copy(number: int) -> Column:
        """The source's words are taken round by round; what lies below the target is in."""
        start = F.col("_carried") + F.col("_before") + number * F.col("source_size")
        share = F.least(F.lit(1.0), (F.round("target") - start) / F.col("_words"))
        # the share of the demand met so far is the schedule's integral up to the time sought
        area = start / F.col("target") * (F.col("begin") + F.col("end")) / 2
        time = 2 * area / (F.col("begin") + F.sqrt(F.pow("begin", F.lit(2)) + 2 * (F.col("end") - F.col("begin")) * area))
        return F.when((F.col("_words") > 0) & (start < F.round("target")), F.struct(share.alias("share"), time.alias("time")))

    copies = F.array_compact(F.array(*[copy(k) for k in range(max_repeats)]))
    return placed.select("_source", "_place", F.struct("source_size", "target", copies.alias("copies")).alias("_plan"))


def document_place(id_col: str, text_col: str) -> Column:
    """A row's place in the order of its source: a hash of its id, or of its text if it has none."""
    return F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(F.xxhash64(F.col(id_col)))


def with_plan(docs: DataFrame, plan: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The rows of ``docs`` that ``plan`` has, with its ``_plan``. The plan has one narrow row per
    document, so both sides are shuffled at any size, and the texts are not sorted for the join."""
    placed = docs.select(*docs.columns, document_place(id_col, text_col).alias("_own_place"))
    same = F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_own_place") == F.col("_place"))
    return placed.join(plan.hint("shuffle_hash"), same).select(*docs.columns, "_plan")


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[Schedule] = CURRICULUM,
    max_repeats: int = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` with ``_mix``, a struct of ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words the mix takes, repeats counted) and ``copies``, an array with
    ``words`` and ``time`` (0 to 1) for each time that the mix takes the row.

    Of the last copy that a source gives, only the words up to the target are counted as taken;
    ``mixed_copies`` gives whole texts.
    A null source is a source of its own, last in order. A null or empty text has size 0 and is
    never taken. Rows of a source that repeat an id share one place: each counts by itself, and all
    are taken at the same times and cut to the same share. An empty table gives an empty result.
    The order within a source is a hash of the id, so the same table always gives the same mix.
    Other columns may have any names; one named ``_mix`` is replaced.
    """
    docs, own = own_names(docs)
    id_col, text_col, source_col = own[id_col], own[text_col], own[source_col]
    plan = plan_mix(docs, schedules, max_repeats, id_col, text_col, source_col)
    sized = docs.withColumn("_size", word_count(F.col(text_col)))
    planned = with_plan(sized, plan, id_col, text_col, source_col)
    copies = F.transform(
        "_plan.copies", lambda c: F.struct(F.round(F.col("_size") * c["share"]).cast("long").alias("words"), c["time"].alias("time"))
    )
    return planned.withColumn("_copies", F.filter(copies, lambda c: c["words"] > 0)).select(
        *[F.col(c).alias(name) for name, c in own.items() if name != "_mix"],
        F.struct(
            F.col("_size").alias("size"), "_plan.source_size", "_plan.target",
            F.aggregate("_copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
            F.col("_copies").alias("copies"),
        ).alias("_mix"),
    )


def mixed_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", time_col: str = "training_time", **settings
) -> DataFrame:
    """The documents, each as often as the mix takes it, in no order. Columns are those of ``docs``
    and the ``time_col`` (0 to 1) at which training reads the copy.

    Texts stay whole: where the target lies within a copy, the copy is taken if that brings the
    source nearer to its target than leaving it out. A column of ``docs`` named as ``time_col`` is replaced.
    """
    docs, own = own_names(docs)
    id_col, text_col, source_col = own[id_col], own[text_col], own[source_col]
    plan = plan_mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    planned = with_plan(docs, plan.where(F.size("_plan.copies") > 0), id_col, text_col, source_col)
    taken = planned.select(*docs.columns, F.explode("_plan.copies").alias("_copy"))
    kept = [F.col(c).alias(name) for name, c in own.items() if name != time_col]
    return taken.where(F.col("_copy.share") >= 0.5).select(*kept, F.col("_copy.time").alias(time_col))


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The documents as training reads them: each as often as the mix takes it, sorted by time.
    Columns are those of ``docs``. Files don't keep the order: a table that is written and read again
    needs the times of ``mixed_copies``."""
    time = "_time"
    while time in docs.columns:
        time += "_"
    return mixed_copies(docs, time_col=time, **settings).orderBy(time).drop(time)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, in the order that training reaches them;
    documents that it leaves out come last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs).select("doc_id", "_mix")
    starts = F.col("time").asc_nulls_last()
    return mix.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken",
        F.when(F.size("_mix.copies") > 0, F.col("_mix.copies")[0]["time"]).alias("time"),
    ).orderBy(starts, "doc_id")
