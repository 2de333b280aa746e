"""Structured Streaming jobs of the screening service.

Every job reads payment messages as a stream and drops redelivered records by
their coordinates (:mod:`cardscreen.streaming.seen`); what it has seen is kept in
the checkpoint, so a restart neither repeats nor loses records. Each
micro-batch is parsed once and written once (:mod:`cardscreen.sinks.batches`): a
batch that runs again adds no rows, and nothing is ever deleted. Scoring jobs
write accepted and rejected records as one table, partitioned by outcome.
Counting jobs write the counts of each batch, which add up when read.

Each ``start_*`` function starts a query and returns it (``trigger`` None
means process what is available and stop; a string such as ``"2 seconds"`` is
a processing-time trigger for a live service). The functions named after a
job run it to completion in a fresh folder under the shared checkpoint folder
and return its final output read back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardscreen.operators import ingest as I
from cardscreen.operators import profiles as PR
from cardscreen.operators import reports as R
from cardscreen.operators import scoring as S
from cardscreen.operators import screening as SC
from cardscreen.operators.cleaning import normalize_phones
from cardscreen.rules import resolve_as_of
from cardscreen.schemas import LEGACY_TOPIC, MESSAGE_KEY, MESSAGES, PAYMENTS_TOPIC, TRANSACTION_FIELDS
from cardscreen.session import work_dir
from cardscreen.sinks import encoders as E
from cardscreen.sinks.batches import read_batches, read_last_batch, write_batch
from cardscreen.sinks.folders import read_latest_version, write_version
from cardscreen.sources import lookups as L
from cardscreen.streaming.publishing import FolderTopic, Topic, publish_once
from cardscreen.streaming.seen import distinct_records
from cardscreen.streaming.source import subscribe, table_messages

KEY = list(MESSAGE_KEY)
VERDICT = ["score", "is_valid", "fail_reason"]
BATCH_COUNT_METRIC = "batch_messages"


def _with_trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query stops; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_date(spark: SparkSession, output: str, as_of: _dt.date | str | None) -> _dt.date:
    """The business date of the run in ``output``: the given one, else that of
    its last start, else today in UTC. It is kept in ``output/as_of``."""
    try:
        last = read_latest_version(spark, f"{output}/as_of").first()[0]
    except FileNotFoundError:
        last = None
    day = last if as_of is None and last else resolve_as_of(as_of)
    if day != last:
        write_version(spark.createDataFrame([(day,)], "as_of DATE"), f"{output}/as_of")
    return day


def count_batches(stream: DataFrame) -> DataFrame:
    """Count the raw messages of each micro-batch (not cumulatively; copies
    included) as the observed metric ``batch_messages``, reported in the
    query's progress."""
    return stream.observe(BATCH_COUNT_METRIC, F.count(F.lit(1)).alias("messages"))


def start_batches(
    records: DataFrame, output: str, write: Callable[[DataFrame, int], None], trigger: str | None
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``, with its checkpoint in ``output``."""
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{output}/_checkpoint")
    return _with_trigger(writer, trigger).start()


# ---- scoring streams --------------------------------------------------------------


def score_batch(batch: DataFrame, as_of: _dt.date, rules: str = "compat") -> DataFrame:
    """Each payment record with its 19 fields (phone without dashes) and verdict, or with its raw
    ``value`` when it is rejected. ``outcome`` is ``accepted`` or the reject reason."""
    parsed = normalize_phones(I.parse_messages(batch, [PAYMENTS_TOPIC]))
    accepted = F.col("reject_reason").isNull()
    return S.score_transactions(parsed, as_of, rules).select(
        *KEY,
        *[F.when(accepted, F.col(c)).alias(c) for c in (*TRANSACTION_FIELDS, *VERDICT)],
        F.when(~accepted, F.col("value")).alias("value"),
        F.coalesce("reject_reason", F.lit(I.ACCEPTED)).alias("outcome"),
    )


def screening_writer(
    output: str,
    screen: Callable[[DataFrame], DataFrame],
    topic: Topic | None = None,
    encode: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: ``screen`` a batch into rows with an ``outcome``, and write them.

    With a ``topic``, the rows as written are then published there once each; ``encode`` gives
    their ``record`` and ``value``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        screened = screen(batch)
        write_batch(screened, f"{output}/screened", batch_id, ["outcome"])
        if topic is not None:
            stored = read_last_batch(batch.sparkSession, f"{output}/screened", screened.schema)
            publish_once(topic, output, batch_id, encode(stored))

    return write


def record_id() -> Column:
    """The coordinates of a record as one text."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in KEY])


def _screened(spark: SparkSession, output: str, extended: bool = False) -> DataFrame:
    nothing = spark.createDataFrame([], MESSAGES)
    if extended:
        empty = SC.screen_messages(nothing, spark.createDataFrame([], PR.PROFILE_BY_CARD))
    else:
        empty = score_batch(nothing, resolve_as_of(None))
    return read_batches(spark, f"{output}/screened", empty=empty.schema)


def read_scored(spark: SparkSession, output: str, extended: bool = False) -> DataFrame:
    """All verdicts that a scoring stream has written to ``output``."""
    return _screened(spark, output, extended).where(F.col("outcome") == I.ACCEPTED).drop("value", "outcome")


def read_rejects(spark: SparkSession, output: str, extended: bool = False) -> DataFrame:
    """All records that a scoring stream has rejected, with raw value and reason."""
    return SC.rejected_messages(_screened(spark, output, extended))


def start_scoring(
    stream: DataFrame,
    output: str,
    as_of: _dt.date | str | None = None,
    trigger: str | None = "2 seconds",
    extended_profiles: DataFrame | None = None,
    rules: str = "compat",
) -> StreamingQuery:
    """Start the live scorer: payments topic, per-batch message count,
    de-duplication, then verdicts and quarantined rejects.

    ``as_of`` is fixed for the run, restarts included. With ``extended_profiles`` (the
    stored per-card-number lookup of ``materialize_profiles``) the extended
    score is used.
    """
    day = run_date(stream.sparkSession, output, as_of)

    def screen(batch: DataFrame) -> DataFrame:
        if extended_profiles is None:
            return score_batch(batch, day, rules)
        return SC.screen_messages(batch, extended_profiles, [PAYMENTS_TOPIC], day, rules)

    records = distinct_records(count_batches(subscribe(stream, [PAYMENTS_TOPIC])))
    return start_batches(records, output, screening_writer(output, screen), trigger)


def _scoring_run(
    spark: SparkSession, data_dir: str, job: str, as_of, run_dir: str | None, extended: bool = False
) -> DataFrame:
    """Run the scorer over the messages table; the verdicts read back."""
    out = run_dir or work_dir(spark, job)
    profiles = materialize_profiles(spark, data_dir, f"{out}/profiles") if extended else None
    run_to_end(start_scoring(table_messages(spark, data_dir), out, as_of, None, profiles))
    return read_scored(spark, out, extended)


def stream_score(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Live scorer over the messages table: every verdict with its 19 fields
    (phone without dashes), valid or not; rejects are quarantined."""
    return _scoring_run(spark, data_dir, "stream_score", as_of, run_dir).select(*KEY, *TRANSACTION_FIELDS, *VERDICT)


def stream_foreach_batch(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Scores and rejects written per micro-batch; the final verdicts."""
    return _scoring_run(spark, data_dir, "stream_foreach_batch", as_of, run_dir).select(*KEY, *VERDICT)


def materialize_profiles(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the card profiles once per run and store the
    one-profile-per-card-number lookup that micro-batches join.

    A run that starts again from its checkpoint reads the lookup it has. Each
    join shuffles both sides unless the lookup is small enough to broadcast, so
    a card that holds a large share of a batch can be split over tasks.
    """
    try:
        return read_latest_version(spark, f"{path}/by_card")
    except FileNotFoundError:
        lookup = PR.profiles_by_card_number(PR.card_profiles(L.load_all(spark, data_dir)))
        write_version(PR.keyed_lookup(lookup), f"{path}/by_card")
        return read_latest_version(spark, f"{path}/by_card")


def stream_score_enriched(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Live scorer with stored profiles and history (extended score)."""
    scored = _scoring_run(spark, data_dir, "stream_score_enriched", as_of, run_dir, extended=True)
    return scored.select(*KEY, "card_id", "card_known", *VERDICT)


# ---- publishing verdicts ----------------------------------------------------------


def _verdict_rows(screened: DataFrame) -> DataFrame:
    """Accepted verdicts as ``[v1,...,v21]`` records."""
    return screened.where(F.col("outcome") == I.ACCEPTED).select(
        record_id().alias("record"), E.topic_row_value().alias("value")
    )


def start_publish_verdicts(
    stream: DataFrame,
    output: str,
    topic: Topic,
    as_of: _dt.date | str | None = None,
    trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Score the payments stream and publish each verdict once, as a ``[v1,...,v21]`` row.

    ``topic`` is a Kafka topic, or a folder in its place. Verdicts and rejects are kept in
    ``output`` as :func:`start_scoring` does.
    """
    day = run_date(stream.sparkSession, output, as_of)
    write = screening_writer(output, lambda batch: score_batch(batch, day), topic, _verdict_rows)
    return start_batches(distinct_records(subscribe(stream, [PAYMENTS_TOPIC])), output, write, trigger)


def stream_publish_verdicts(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Published verdict records of the whole messages table."""
    out = run_dir or work_dir(spark, "stream_publish_verdicts")
    topic = FolderTopic(f"{out}/published")
    run_to_end(start_publish_verdicts(table_messages(spark, data_dir), out, topic, as_of, None))
    return topic.read(spark).select("value")


# ---- running counts ---------------------------------------------------------------


def outcomes(records: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each record of the payments topic with ``outcome``: valid, invalid or
    rejected. One parse and one projection per record; works on a stream."""
    parsed = I.parse_messages(records, [PAYMENTS_TOPIC], carry=("msg_ts",))
    scored = S.score_transactions(parsed, as_of)
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(F.col("is_valid"), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    return scored.select(*KEY, "msg_ts", outcome.alias("outcome"))


def start_counts(
    records: DataFrame,
    output: str,
    count: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    trigger: str | None,
) -> StreamingQuery:
    """Write what ``count`` makes of each micro-batch: partial counts per ``keys``, which
    :func:`read_counts` adds up. Counts of old batches are added up when they are written
    together, so the query keeps no totals and the output stays small."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(count(batch), f"{output}/counts", batch_id, combine=lambda rows: R.add_up(rows, keys))

    return start_batches(records, output, write, trigger)


def read_counts(spark: SparkSession, output: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current totals of :func:`start_counts`, with the columns of ``schema``."""
    empty = StructType.fromDDL(schema)
    return R.add_up(read_batches(spark, f"{output}/counts", empty=empty), keys).select(*empty.names)


VALIDITY_COUNTS = "outcome STRING, n BIGINT"


def start_validity_counts(
    stream: DataFrame, output: str, as_of: _dt.date | str | None = None, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Running totals of valid, invalid and rejected records; :func:`read_validity_counts` reads them."""
    day = run_date(stream.sparkSession, output, as_of)
    records = distinct_records(outcomes(subscribe(stream, [PAYMENTS_TOPIC]), day))
    return start_counts(
        records, output, lambda batch: batch.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")), ["outcome"], trigger
    )


def read_validity_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_counts(spark, output, VALIDITY_COUNTS, ["outcome"])


def stream_validity_counts(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Totals of valid, invalid and rejected payment records."""
    out = run_dir or work_dir(spark, "stream_validity_counts")
    run_to_end(start_validity_counts(table_messages(spark, data_dir), out, as_of, None))
    return read_validity_counts(spark, out)


WINDOW = ["window_start", "window_end"]
WINDOWED_COUNTS = "window_start TIMESTAMP, window_end TIMESTAMP, n_valid BIGINT, n_invalid BIGINT, n_rejected BIGINT"


def start_windowed_counts(
    stream: DataFrame, output: str, as_of: _dt.date | str | None = None, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Valid, invalid and rejected records per UTC hour of record time.

    Late records are counted in their own hour however late they come.
    """
    records = distinct_records(
        outcomes(subscribe(stream, [PAYMENTS_TOPIC]), run_date(stream.sparkSession, output, as_of))
    )

    def count(batch: DataFrame) -> DataFrame:
        by_hour = batch.groupBy(F.window("msg_ts", "1 hour").alias("w")).agg(
            *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("valid", "invalid", "rejected")]
        )
        return by_hour.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_valid", "n_invalid", "n_rejected"
        )

    return start_counts(records, output, count, WINDOW, trigger)


def read_windowed_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_counts(spark, output, WINDOWED_COUNTS, WINDOW)


def windowed_verdict_counts(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Hourly valid, invalid and rejected counts of the whole messages table."""
    out = run_dir or work_dir(spark, "windowed_verdict_counts")
    run_to_end(start_windowed_counts(table_messages(spark, data_dir), out, as_of, None))
    return read_windowed_counts(spark, out)


# ---- source, per-batch counts and word counts --------------------------------------


def start_source(
    stream: DataFrame, output: str, topics: str | Sequence[str], trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Subscribe to topics and append each distinct record (coordinates,
    time, raw value) to a checkpointed Parquet file sink."""
    records = distinct_records(subscribe(stream, topics))
    writer = (
        records.writeStream.format("parquet")
        .option("path", f"{output}/records")
        .option("checkpointLocation", f"{output}/_checkpoint")
    )
    return _with_trigger(writer, trigger).start()


def stream_source(
    spark: SparkSession,
    data_dir: str,
    topics: str = "payments, payments_v1",
    run_dir: str | None = None,
) -> DataFrame:
    """Distinct records of the listed topics, values untouched."""
    out = run_dir or work_dir(spark, "stream_source")
    run_to_end(start_source(table_messages(spark, data_dir), out, topics, None))
    return spark.read.parquet(f"{out}/records")


def start_batch_message_count(stream: DataFrame, output: str, trigger: str | None = "2 seconds") -> StreamingQuery:
    """Write the number of raw messages of each micro-batch (one row per batch,
    not cumulative) to ``output/counts``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count(F.lit(1)).alias("messages")).select(
            F.lit(batch_id).cast("long").alias("batch"), "messages"
        )
        write_batch(counted, f"{output}/counts", batch_id)

    return start_batches(stream, output, write, trigger)


def read_batch_message_counts(spark: SparkSession, output: str) -> DataFrame:
    """One row per micro-batch: its number and its messages."""
    return read_batches(spark, f"{output}/counts", empty=StructType.fromDDL("batch BIGINT, messages BIGINT"))


def batch_message_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Raw messages per micro-batch of the messages table."""
    out = run_dir or work_dir(spark, "batch_message_count")
    run_to_end(start_batch_message_count(table_messages(spark, data_dir), out, None))
    return read_batch_message_counts(spark, out)


def word_counts(records: DataFrame) -> DataFrame:
    """Tokens of message values counted, case-sensitively.

    NULL values and non-empty values of only spaces are skipped; trailing
    spaces are removed, then the value is split at every single space
    (consecutive or leading spaces give empty tokens, an empty value one
    empty token). Counts are combined map-side before the shuffle.
    """
    values = records.where(F.col("value").isNotNull() & ~F.col("value").rlike("^ +\\z"))
    tokens = values.select(F.explode(F.split(F.rtrim(F.col("value")), " ", -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_batch_word_count(
    stream: DataFrame, output: str, topics: str | Sequence[str] | None = None, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Count tokens per micro-batch of distinct records (of ``topics``, or of
    every topic when None)."""
    records = distinct_records(stream if topics is None else subscribe(stream, topics))
    return start_counts(records, output, word_counts, ["word"], trigger)


def batch_word_count(
    spark: SparkSession,
    data_dir: str,
    topics: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Per-batch token counts of message values (every topic by default),
    summed over batches."""
    out = run_dir or work_dir(spark, "batch_word_count")
    run_to_end(start_batch_word_count(table_messages(spark, data_dir), out, topics, None))
    return read_counts(spark, out, "word STRING, count BIGINT", ["word"])


def start_console(
    stream: DataFrame,
    as_of: _dt.date | str | None = None,
    num_rows: int = 20,
    trigger: str | None = "2 seconds",
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print the leading verdicts of each micro-batch to the console, with
    card numbers cut to their last four digits and no CVV."""
    day = resolve_as_of(as_of)
    parsed = I.ingest_json(subscribe(stream, [PAYMENTS_TOPIC]), dedup=False).accepted
    verdicts = E.redact(S.score_transactions(parsed, day)).select(*KEY, "card", *VERDICT)
    writer = verdicts.writeStream.format("console").option("numRows", str(num_rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def transactions_view(stream: DataFrame, name: str = "transactions") -> DataFrame:
    """Register the parsed payment stream as a view, so SQL over ``name``
    returns a stream (``spark.sql("SELECT ... FROM transactions")``)."""
    parsed = I.ingest_json(distinct_records(subscribe(stream, [PAYMENTS_TOPIC])), dedup=False).accepted
    parsed.createOrReplaceTempView(name)
    return parsed


def _attempts(stream: DataFrame, as_of: _dt.date) -> DataFrame:
    """What the card-testing monitors need of each accepted payment, copies included."""
    txns = I.ingest_json(subscribe(stream, [PAYMENTS_TOPIC]), dedup=False, carry=("msg_ts",)).accepted
    return S.score_transactions(txns, as_of).select(*KEY, "msg_ts", "card", "cvv", "expiration", "is_valid")


def start_card_testing_bursts(
    stream: DataFrame,
    output: str,
    as_of: _dt.date | str | None = None,
    window_hours: int = 24,
    trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Keep card-testing burst counts up to date on the payment stream.

    Each micro-batch of distinct records is scored and reduced to partial
    counts per window, card number, CVV and expiry;
    :func:`read_card_testing_bursts` combines them into the current report.
    Partials are small, add up exactly, and keep no per-card state in the query.
    """
    records = distinct_records(_attempts(stream, run_date(stream.sparkSession, output, as_of)))
    keys = ["window_start", "card", "cvv", "expiration"]
    return start_counts(records, output, lambda batch: R.burst_partials(batch, window_hours), keys, trigger)


def read_card_testing_bursts(
    spark: SparkSession, output: str, min_attempts: int = 5, window_hours: int = 24
) -> DataFrame:
    """The current burst report of :func:`start_card_testing_bursts`."""
    empty = StructType.fromDDL(
        "window_start TIMESTAMP, card STRING, cvv STRING, expiration STRING, attempts BIGINT, failed_attempts BIGINT"
    )
    partials = read_batches(spark, f"{output}/counts", empty=empty)
    return R.bursts_from_partials(partials, min_attempts, window_hours)


def stream_card_testing_bursts(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Card-testing bursts of the whole messages table, kept by the stream."""
    out = run_dir or work_dir(spark, "stream_card_testing_bursts")
    run_to_end(start_card_testing_bursts(table_messages(spark, data_dir), out, as_of, trigger=None))
    return read_card_testing_bursts(spark, out)


def start_card_attempts(
    stream: DataFrame, output: str, as_of: _dt.date | str | None = None, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Keep the card-testing monitor up to date on the payment stream: each
    micro-batch of distinct records adds exact partial counts per card, CVV
    and expiry; :func:`read_card_attempts` combines them."""
    records = distinct_records(_attempts(stream, run_date(stream.sparkSession, output, as_of)))
    return start_counts(records, output, R.attempt_partials, ["card", "cvv", "expiration"], trigger)


def read_card_attempts(spark: SparkSession, output: str) -> DataFrame:
    """The current per-card summary of :func:`start_card_attempts`."""
    empty = StructType.fromDDL(
        "card STRING, cvv STRING, expiration STRING, attempts BIGINT, valid_attempts BIGINT, "
        "first_seen TIMESTAMP, last_seen TIMESTAMP"
    )
    return R.attempts_from_partials(read_batches(spark, f"{output}/counts", empty=empty))


def stream_card_attempts(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, run_dir: str | None = None
) -> DataFrame:
    """Per-card attempt summary of the whole messages table, kept by the stream."""
    out = run_dir or work_dir(spark, "stream_card_attempts")
    run_to_end(start_card_attempts(table_messages(spark, data_dir), out, as_of, trigger=None))
    return read_card_attempts(spark, out)


REJECT_COUNTS = "window_start TIMESTAMP, window_end TIMESTAMP, topic STRING, reason STRING, n BIGINT"
REJECT_KEYS = [*WINDOW, "topic", "reason"]


def start_reject_reasons_by_hour(
    stream: DataFrame, output: str, trigger: str | None = "2 seconds"
) -> StreamingQuery:
    """Rejected records of both payment topics per UTC hour of record time,
    topic and reason, updated as records arrive (late ones in their own
    hour)."""
    parsed = I.parse_messages(stream, [PAYMENTS_TOPIC, LEGACY_TOPIC], carry=("msg_ts",))
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        *KEY, "msg_ts", F.col("reject_reason").alias("reason")
    )
    return start_counts(distinct_records(rejected), output, R.reject_reasons_by_hour, REJECT_KEYS, trigger)


def read_reject_reasons_by_hour(spark: SparkSession, output: str) -> DataFrame:
    return read_counts(spark, output, REJECT_COUNTS, REJECT_KEYS)


def stream_reject_reasons_by_hour(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly reject counts of the whole messages table, kept by the stream."""
    out = run_dir or work_dir(spark, "stream_reject_reasons_by_hour")
    run_to_end(start_reject_reasons_by_hour(table_messages(spark, data_dir), out, None))
    return read_reject_reasons_by_hour(spark, out)
