"""Row encoders: delimited lines, JSON wire messages, bracketed topic rows and
redaction. Pure column expressions, so they run inside generated code and
work on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions.text import nz
from cardscreen.schemas import FIELD_TO_WIRE, TRANSACTION_FIELDS

SCORED_FIELDS = (*TRANSACTION_FIELDS, "score", "is_valid")


def csv_field(c: Column | str) -> Column:
    """A field as written in a comma line: enclosed in double quotes, with
    inner quotes doubled, when it holds a comma, a quote, CR or LF; otherwise
    as it is. NULL and '' are written as nothing."""
    v = nz(c)
    return F.when(v.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def delimited_line(fields: Sequence[str] = TRANSACTION_FIELDS) -> Column:
    """The fields joined by commas in order, quoted where needed."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def export_delimited(txns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One comma line per transaction in field order."""
    return txns.select(*keep, delimited_line().alias("line"))


def scored_line() -> Column:
    """A scored transaction as a 21-field comma line: the 19 fields, the score
    and ``true``/``false``."""
    return F.concat_ws(
        ",",
        *[csv_field(f) for f in TRANSACTION_FIELDS],
        F.col("score").cast("string"),
        F.when(F.col("is_valid"), F.lit("true")).otherwise(F.lit("false")),
    )


def topic_row_value(fields: Sequence[str] = SCORED_FIELDS) -> Column:
    """``[v1,v2,...]``: values joined by commas, unquoted, NULL as ``null``;
    booleans as ``true``/``false``."""
    return F.concat(
        F.lit("["), F.array_join(F.array(*[F.col(f).cast("string") for f in fields]), ",", "null"), F.lit("]")
    )


def topic_rows(scored: DataFrame) -> DataFrame:
    """Every scored row as an unkeyed topic record."""
    return scored.select(topic_row_value().alias("value"))


def wire_json(fields: Sequence[str] = TRANSACTION_FIELDS) -> Column:
    """The transaction as one JSON object with camelCase keys; every value a
    JSON string, NULL written as ""."""
    return F.to_json(F.struct(*[nz(f).alias(FIELD_TO_WIRE[f]) for f in fields]))


def publish_json(txns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transactions as unkeyed JSON payment messages (``value``)."""
    return txns.select(*keep, wire_json().alias("value"))


def redact(scored: DataFrame) -> DataFrame:
    """Card reduced to its last four ASCII digits (fewer if it holds fewer),
    CVV blanked. No output column keeps more than four card digits."""
    return scored.withColumns(
        {
            "card": F.substring(F.regexp_replace(nz("card"), "[^0-9]", ""), -4, 4),
            "cvv": F.lit(""),
        }
    )
