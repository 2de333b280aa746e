"""Screening of raw payment messages against the card profiles on file."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.operators import ingest as I
from cardscreen.operators import profiles as PR
from cardscreen.operators import scoring as S
from cardscreen.schemas import LEGACY_TOPIC, MESSAGE_KEY, PAYMENTS_TOPIC

TOPICS = (PAYMENTS_TOPIC, LEGACY_TOPIC)


def utc_date(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def screen_messages(
    messages: DataFrame,
    by_card: DataFrame,
    topics: Sequence[str] = TOPICS,
    as_of: _dt.date | None = None,
    rules: str = "compat",
) -> DataFrame:
    """Each message of the topics with its extended verdict, or with its raw
    value when it is rejected.

    ``by_card`` is the lookup of one profile per card number. Expiry is judged
    on ``as_of``, or else on the UTC day of the message, so that a replay repeats
    the verdicts. ``outcome`` is ``accepted`` or the reject reason. Messages are
    parsed once, and only the card number and the message's own points go
    through the join.
    """
    parsed = I.parse_messages(messages, topics, carry=("msg_ts",))
    accepted = F.col("reject_reason").isNull()
    pre = S.gate_and_base(parsed, as_of or utc_date("msg_ts"), rules).select(
        *MESSAGE_KEY,
        "card",
        "fail_reason",
        "base_score",
        F.when(~accepted, F.col("value")).alias("value"),
        F.coalesce("reject_reason", F.lit(I.ACCEPTED)).alias("outcome"),
    )
    scored = S.extended_from_base(PR.join_profiles(pre, by_card), rules)
    return scored.select(
        *MESSAGE_KEY, "card_id", "card_known", "score", "is_valid", "fail_reason", "value", "outcome"
    )


def accepted_verdicts(screened: DataFrame) -> DataFrame:
    """The verdicts among the rows of :func:`screen_messages`."""
    return screened.where(F.col("outcome") == I.ACCEPTED).select(
        *MESSAGE_KEY, "card_id", "card_known", "score", "is_valid", "fail_reason"
    )


def rejected_messages(screened: DataFrame) -> DataFrame:
    """The rejected messages with raw value and reason."""
    return screened.where(F.col("outcome") != I.ACCEPTED).select(*MESSAGE_KEY, "value", F.col("outcome").alias("reason"))
