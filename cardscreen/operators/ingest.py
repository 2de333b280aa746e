"""Ingest: raw messages and comma lines into the 19-column transaction table.

Every ingest returns an :class:`Ingested` pair: the accepted transactions and a
rejects table holding the raw input and a reason. Nothing is dropped silently
and no bad record stops a job: accepted plus rejected equals the input.

Message records are identified by their coordinates (topic, partition,
offset); redelivered copies are identical rows. ``dedup=True`` keeps one row
per record. Jobs that project the transactions down to a few columns (scoring,
reports) pass ``dedup=False`` and drop copies after their own projection, so
the de-duplicating shuffle moves narrow rows instead of whole messages. The
hash aggregation behind :func:`drop_copies` combines copies map-side first, so
even a record copied a million times costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.schemas import (
    LEGACY_TOPIC,
    MESSAGE_KEY,
    PAYMENTS_TOPIC,
    SHORT_FIELDS,
    SHORT_WIRE_KEYS,
    TRANSACTION_FIELDS,
    WIRE_KEYS,
)

# Message formats by topic: the JSON keys a record must hold and the
# transaction columns they fill, position by position.
MESSAGE_FORMATS = {
    PAYMENTS_TOPIC: (WIRE_KEYS, TRANSACTION_FIELDS),
    LEGACY_TOPIC: (SHORT_WIRE_KEYS, SHORT_FIELDS),
}

MALFORMED = "malformed"
MISSING_KEY = "missing_key"
FIELD_COUNT = "field_count"


class Ingested(NamedTuple):
    accepted: DataFrame
    rejects: DataFrame


def _unique(items: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for item in items:
        seen.setdefault(item, None)
    return list(seen)


def _by_topic(topics: Sequence[str], values: dict[str, Column]) -> Column:
    """One expression per topic, chosen by the row's topic."""
    if len(topics) == 1:
        return values[topics[0]]
    expr = None
    for t in topics:
        cond = F.col("topic") == F.lit(t)
        expr = F.when(cond, values[t]) if expr is None else expr.when(cond, values[t])
    return expr


# JSON reader options: strict JSON only (no single quotes, NaN, comments or
# leading zeros). Unparseable text gives NULL.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}


# The reader stops at the end of the first JSON value and ignores what follows.
# So a message is read as the first of two array elements, and the second one,
# which carries a hash of the message, must be found right behind it.
_END = "_end_of_message"

# The reader rewrites numbers (1.10 as 1.1, 1e2 as 100.0), so those that it
# could change are put in quotes first. Each match starts where the last one
# ended and steps over whole strings, so digits inside strings stay untouched.
_REWRITTEN_NUMBER = r":\s*-?(?:0|\d+[.eE])"
_NEXT_NUMBER = (
    r'(?s)\G((?:[^"\-\d]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+\-]?\d++)?+)(?=\s*+[,}\]])"
)


def _mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def _read_elements(value: Column, keys: Sequence[str]) -> Column:
    """An array of the message, as a struct with the text of each key, and the end mark."""
    element = T.StructType([T.StructField(k, T.StringType()) for k in [*keys, _END]])
    quoted = F.when(value.rlike(_REWRITTEN_NUMBER), F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')).otherwise(value)
    text = F.concat(F.lit("["), quoted, F.lit(f',{{"{_END}":"'), _mark(value), F.lit('"}]'))
    return F.from_json(text, T.ArrayType(element), STRICT_JSON)


def parse_messages(
    messages: DataFrame,
    topics: Sequence[str] = (PAYMENTS_TOPIC,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse JSON payment messages of the given topics, without splitting.

    Returns the coordinates, ``carry`` columns, the raw ``value``, the 19
    transaction fields and ``reject_reason`` (NULL for an accepted record;
    ``malformed`` for NULL, unparseable or non-object values; ``missing_key``
    when a key of the topic's format is absent). A JSON string gives its
    decoded text, a number its literal text, JSON null ''. Keys are
    case-sensitive and extra keys are ignored.

    Each value is parsed once, strictly, by ``from_json`` over the union of
    the formats' keys. A key that is present holds a value or JSON null, so
    only rows with a NULL field need the key list (``json_object_keys``) to
    tell a missing key from a JSON null; the CASE evaluates it for those rows
    alone.
    """
    topics = list(topics)
    for t in topics:
        if t not in MESSAGE_FORMATS:
            raise ValueError(f"no message format for topic {t!r}")
    all_keys = _unique(k for t in topics for k in MESSAGE_FORMATS[t][0])
    source = messages.where(F.col("topic").isin(topics))
    # A generator's output is computed once. As a plain column the parse would be repeated by every
    # filter on the columns made from it.
    once = F.inline_outer(F.array(F.struct(_read_elements(F.col("value"), all_keys).alias("_json"))))
    parsed = source.select(*MESSAGE_KEY, *carry, "value", once)
    json = F.get("_json", F.lit(0))
    whole = (F.size("_json") == 2) & (F.get("_json", F.lit(1))[_END] == _mark(F.col("value")))

    def required(t: str) -> list[str]:
        return list(MESSAGE_FORMATS[t][0])

    all_filled = _by_topic(
        topics, {t: F.greatest(*[json.getField(k).isNull() for k in required(t)]) == F.lit(False) for t in topics}
    )
    missing = _by_topic(
        topics,
        {
            t: F.size(F.array_except(F.array(*[F.lit(k) for k in required(t)]), F.json_object_keys("value")))
            for t in topics
        },
    )
    reason = (
        F.when(json.isNull() | ~F.coalesce(whole, F.lit(False)), F.lit(MALFORMED))
        .when(all_filled, F.lit(None).cast("string"))
        .when(missing > 0, F.lit(MISSING_KEY))
        .otherwise(F.lit(None).cast("string"))
    )
    fields = []
    for field in TRANSACTION_FIELDS:
        per_topic = {}
        for t in topics:
            keys, names = MESSAGE_FORMATS[t]
            if field in names:
                per_topic[t] = F.coalesce(json.getField(keys[names.index(field)]), F.lit(""))
            else:
                per_topic[t] = F.lit("")
        fields.append(_by_topic(topics, per_topic).alias(field))
    return parsed.select(*MESSAGE_KEY, *carry, "value", *fields, reason.alias("reject_reason"))


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per record. Redelivered copies are identical rows, so dropping
    duplicate rows keeps exactly one row per record; grouping by every column
    runs as a hash aggregation that combines copies map-side before the
    shuffle."""
    return df.distinct()


def ingest_messages(
    messages: DataFrame,
    topics: Sequence[str] = (PAYMENTS_TOPIC,),
    dedup: bool = True,
    carry: Sequence[str] = (),
) -> Ingested:
    """Parse JSON payment messages into accepted transactions and rejects.

    A record is accepted when its value is a JSON object holding every key of
    its topic's format (see :func:`parse_messages`). Rejected records keep
    their coordinates and raw value, with ``reason``. ``carry`` names extra
    input columns to keep, such as ``msg_ts``.
    """
    parsed = parse_messages(messages, topics, carry)
    accepted = parsed.where(F.col("reject_reason").isNull()).select(*MESSAGE_KEY, *carry, *TRANSACTION_FIELDS)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_KEY, *carry, "value", F.col("reject_reason").alias("reason")
    )
    if dedup:
        accepted = drop_copies(accepted)
        rejects = drop_copies(rejects)
    return Ingested(accepted, rejects)


ACCEPTED = "accepted"


def ingest_outcomes(
    messages: DataFrame, topics: Sequence[str] = (PAYMENTS_TOPIC,), carry: Sequence[str] = ()
) -> DataFrame:
    """Accepted transactions and rejects in one table, one row per record.

    ``outcome`` is ``accepted`` or the reject reason. Accepted rows hold the
    19 fields and no raw value; rejected rows hold the raw value and no
    fields. Written partitioned by ``outcome``, it gives both outputs from one
    parse and one write, and readers of either side read only its partitions.
    """
    parsed = parse_messages(messages, topics, carry)
    accepted = F.col("reject_reason").isNull()
    return drop_copies(
        parsed.select(
            *MESSAGE_KEY,
            *carry,
            *[F.when(accepted, F.col(f)).alias(f) for f in TRANSACTION_FIELDS],
            F.when(~accepted, F.col("value")).alias("value"),
            F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome"),
        )
    )


def split_outcomes(outcomes: DataFrame, carry: Sequence[str] = ()) -> Ingested:
    """The accepted and rejected sides of an :func:`ingest_outcomes` table."""
    accepted = outcomes.where(F.col("outcome") == ACCEPTED).select(*MESSAGE_KEY, *carry, *TRANSACTION_FIELDS)
    rejects = outcomes.where(F.col("outcome") != ACCEPTED).select(
        *MESSAGE_KEY, *carry, "value", F.col("outcome").alias("reason")
    )
    return Ingested(accepted, rejects)


def ingest_json(messages: DataFrame, dedup: bool = True, carry: Sequence[str] = ()) -> Ingested:
    """Current 19-field messages (topic ``payments``) into transactions."""
    return ingest_messages(messages, (PAYMENTS_TOPIC,), dedup, carry)


def ingest_json_short(messages: DataFrame, dedup: bool = True, carry: Sequence[str] = ()) -> Ingested:
    """Older 12-field messages (topic ``payments_v1``), widened to 19 columns;
    the fields the old format lacks are ''."""
    return ingest_messages(messages, (LEGACY_TOPIC,), dedup, carry)


def ingest_mixed_topics(messages: DataFrame, dedup: bool = True, carry: Sequence[str] = ()) -> Ingested:
    """Both topics into one transaction table and one rejects table, in a
    single pass over the messages."""
    return ingest_messages(messages, (PAYMENTS_TOPIC, LEGACY_TOPIC), dedup, carry)


LINE_KEY = ("file_name", "line_no")


def ingest_delimited(replay_lines: DataFrame, carry: Sequence[str] = ()) -> Ingested:
    """Comma lines of load-test replay files into transactions.

    Line 1 of each file (the header) and lines that are empty or only spaces
    are skipped. One trailing carriage return is removed, then the line is
    split at every comma, without quoting or trimming. 19 fields fill the
    transaction in order; 12 fields fill the older format's columns and leave
    the rest ''. Any other count is rejected with reason ``field_count``.
    """
    lines = replay_lines.where((F.col("line_no") != 1) & ~F.coalesce(F.col("value"), F.lit("")).rlike("^ *\\z"))
    body = F.regexp_replace(F.col("value"), "\\r\\z", "")
    split = lines.select(*LINE_KEY, *carry, "value", F.split(body, ",", -1).alias("_f"))
    n = F.size("_f")

    def field_at(names: Sequence[str], field: str) -> Column:
        return F.col("_f").getItem(names.index(field)) if field in names else F.lit("")

    fields = [
        F.when(n == 19, field_at(TRANSACTION_FIELDS, f)).otherwise(field_at(SHORT_FIELDS, f)).alias(f)
        for f in TRANSACTION_FIELDS
    ]
    accepted = split.where(n.isin(19, 12)).select(*LINE_KEY, *carry, *fields)
    rejects = split.where(~n.isin(19, 12)).select(*LINE_KEY, *carry, "value", F.lit(FIELD_COUNT).alias("reason"))
    return Ingested(accepted, rejects)
