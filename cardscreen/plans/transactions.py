"""Jobs over payment messages: ingest, audits, scores and transaction reports.

Each job takes a session and a data folder (``<folder>/<table>.parquet``) and
returns a DataFrame; nothing is collected. ``as_of`` is the business date that
card expiry is compared with (default: today in UTC, fixed when the job is
built).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cardscreen.functions import checks as C
from cardscreen.operators import ingest as I
from cardscreen.operators import reports as R
from cardscreen.operators import scoring as S
from cardscreen.schemas import MESSAGE_KEY
from cardscreen.session import work_dir
from cardscreen.sinks.folders import write_version
from cardscreen.sources.tables import read_table

KEY = list(MESSAGE_KEY)
VERDICT = ["score", "is_valid", "fail_reason"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def ingest_messages_job(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...], output: str | None = None
) -> I.Ingested:
    """Ingest messages of ``topics`` and write the accepted transactions and
    the rejects (coordinates, raw value, reason) as one new table version
    partitioned by outcome under ``output`` (default: a fresh folder under the
    shared checkpoint folder). Returns both sides read back."""
    root = output or work_dir(spark, "ingest")
    outcomes = I.ingest_outcomes(_messages(spark, data_dir), topics)
    path = write_version(outcomes, root, partition_by=["outcome"])
    return I.split_outcomes(spark.read.schema(outcomes.schema).parquet(path))


def ingest_json(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accepted 19-field payment messages as transactions, one per record;
    rejects are written beside them."""
    return ingest_messages_job(spark, data_dir, ("payments",), output).accepted


def ingest_json_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Payment messages that could not be ingested, with raw value and reason."""
    return ingest_messages_job(spark, data_dir, ("payments",), output).rejects


def ingest_json_short(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accepted older 12-field messages, widened to the 19-column table;
    rejects are written beside them."""
    return ingest_messages_job(spark, data_dir, ("payments_v1",), output).accepted


def ingest_mixed_topics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Both message topics in one transaction table; the rejects of both go
    to one rejects output beside it."""
    return ingest_messages_job(spark, data_dir, ("payments", "payments_v1"), output).accepted


def ingest_mixed_topics_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rejects of both message topics in one table."""
    return ingest_messages_job(spark, data_dir, ("payments", "payments_v1"), output).rejects


def _scored(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None,
    rules: str,
    topics: tuple[str, ...] = ("payments",),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Score, project to key and verdict, then drop redelivered copies.

    Copies are identical, so de-duplicating after the narrow projection gives
    the same rows while the shuffle carries six columns instead of the message.
    """
    txns = I.ingest_messages(_messages(spark, data_dir), topics, dedup=False, carry=carry).accepted
    return I.drop_copies(S.score_transactions(txns, as_of, rules).select(*KEY, *carry, *VERDICT))


def score_transactions(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Score, verdict and first failed check of every payment, compat rules."""
    return _scored(spark, data_dir, as_of, "compat")


def score_transactions_standard(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Score, verdict and first failed check of every payment, standard rules."""
    return _scored(spark, data_dir, as_of, "standard")


def score_legacy_messages(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Score older 12-field messages after widening them (compat rules)."""
    return _scored(spark, data_dir, as_of, "compat", topics=("payments_v1",))


def _audit(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return I.drop_copies(txns.select(*KEY, *columns))


def audit_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card check of each transaction under both rule sets."""
    return _audit(
        spark,
        data_dir,
        C.card_ok("card", "compat").alias("card_ok_compat"),
        C.card_ok("card", "standard").alias("card_ok_standard"),
    )


def audit_cvv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CVV check of each transaction under both rule sets."""
    return _audit(
        spark,
        data_dir,
        C.cvv_ok("cvv", "compat").alias("cvv_ok_compat"),
        C.cvv_ok("cvv", "standard").alias("cvv_ok_standard"),
    )


def audit_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing street-form check of each transaction under both rule sets."""
    return _audit(
        spark,
        data_dir,
        C.address_ok("billing_address", "compat").alias("address_ok_compat"),
        C.address_ok("billing_address", "standard").alias("address_ok_standard"),
    )


def audit_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing zip check of each transaction under both rule sets."""
    return _audit(
        spark,
        data_dir,
        C.zip_ok("billing_zip", "compat").alias("zip_ok_compat"),
        C.zip_ok("billing_zip", "standard").alias("zip_ok_standard"),
    )


def audit_expiry(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Expiry format and date check of each transaction under both rule sets."""
    return _audit(
        spark,
        data_dir,
        C.expiry_ok("expiration", as_of, "compat").alias("expiry_ok_compat"),
        C.expiry_ok("expiration", as_of, "standard").alias("expiry_ok_standard"),
    )


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of card, billing state, billing country and expiry."""
    card, state = C.present("card"), C.present("billing_state")
    country, expiry = C.present("billing_country"), C.present("expiration")
    return _audit(
        spark,
        data_dir,
        card.alias("card_present"),
        state.alias("state_present"),
        country.alias("country_present"),
        expiry.alias("expiry_present"),
        (card & state & country & expiry).alias("all_present"),
    )


def basic_gate(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """The seven-check gate and the first failed check, under both rule sets."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return I.drop_copies(S.basic_gate(txns, as_of, keep=KEY))


def identity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, phone and email points of each transaction."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return I.drop_copies(S.identity_points(txns, keep=KEY))


def country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping-country penalty of each transaction."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return I.drop_copies(S.country_mismatch(txns, keep=KEY))


def fail_reason_summary(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, rules: str = "compat"
) -> DataFrame:
    """Transactions counted by failed check, and by score among those passing."""
    return R.outcome_summary(_scored(spark, data_dir, as_of, rules))


def rule_set_diff(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Transactions whose compat and standard scores differ.

    Both rule sets are evaluated in one projection over one parse of each
    message.
    """
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return I.drop_copies(R.rule_set_diff(txns, as_of, keep=KEY))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages counted per topic and reason."""
    rejects = I.ingest_mixed_topics(_messages(spark, data_dir), dedup=False).rejects
    return R.reject_reasons(rejects)


def reject_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC hour of record time, topic and reason."""
    rejects = I.ingest_mixed_topics(_messages(spark, data_dir), dedup=False, carry=("msg_ts",)).rejects
    return R.reject_reasons_by_hour(rejects)


def card_attempt_summary(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per card number: attempts, passes, distinct CVVs and expiries tried."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False, carry=("msg_ts",)).accepted
    scored = S.score_transactions(txns, as_of).select(*KEY, "msg_ts", "card", "cvv", "expiration", "is_valid")
    return R.card_attempt_summary(I.drop_copies(scored))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct card numbers per UTC day (HyperLogLog++)."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False, carry=("msg_ts",)).accepted
    return R.approx_distinct_cards(txns.select("msg_ts", "card"))  # copies don't change a distinct count


def approx_top_cards(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Card numbers making up at least ``share`` of all payment messages."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False).accepted
    return R.top_cards(txns, share)


def transactions_view_sql(spark: SparkSession, data_dir: str, query: str = "SELECT * FROM transactions") -> DataFrame:
    """Register parsed transactions as the view ``transactions`` and run SQL."""
    I.ingest_json(_messages(spark, data_dir)).accepted.createOrReplaceTempView("transactions")
    return spark.sql(query)


def sql_over_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT * FROM transactions`` over the registered view."""
    return transactions_view_sql(spark, data_dir)



def card_testing_bursts(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    min_attempts: int = 5,
    window_hours: int = 24,
) -> DataFrame:
    """Card numbers tried at least ``min_attempts`` times in one UTC window
    (a day by default)."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False, carry=("msg_ts",)).accepted
    scored = S.score_transactions(txns, as_of).select(*KEY, "msg_ts", "card", "cvv", "expiration", "is_valid")
    return R.card_testing_bursts(I.drop_copies(scored), min_attempts, window_hours)


def drop_addresses(spark: SparkSession, data_dir: str, min_cards: int = 3) -> DataFrame:
    """Addresses to which many different cards send goods, a sign of a drop
    point for purchases on stolen cards."""
    txns = I.ingest_json(_messages(spark, data_dir), dedup=False, carry=("msg_ts",)).accepted
    return R.drop_addresses(txns, min_cards)
