"""Small-row builders and result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

from cardscreen.schemas import MESSAGES, TRANSACTION, TRANSACTION_FIELDS, WIRE_KEYS

# A transaction that passes both rule sets and scores 95 (made-up values).
BASE = {
    "name_on_card": "Jo Doe",
    "card": "5555555555554444",
    "cvv": "123",
    "expiration": "06/21",
    "phone": "1234567890",
    "email": "jo@example.com",
    "billing_name": "Jo Doe",
    "billing_address": "123 Street St NE",
    "billing_address2": "",
    "billing_city": "Salem",
    "billing_country": "US",
    "billing_state": "OR",
    "billing_zip": "12345",
    "shipping_address": "",
    "shipping_address2": "",
    "shipping_city": "",
    "shipping_country": "US",
    "shipping_state": "",
    "shipping_zip": "",
}

AS_OF = dt.date(2021, 4, 15)


def txn(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def txn_frame(spark, rows):
    """Rows of transaction dicts, numbered as msg_offset on topic payments."""
    data = [("payments", 0, i, *[r.get(f) for f in TRANSACTION_FIELDS]) for i, r in enumerate(rows)]
    schema = "topic STRING, kafka_partition INT, msg_offset BIGINT, " + ", ".join(
        f"{f.name} STRING" for f in TRANSACTION.fields
    )
    return spark.createDataFrame(data, schema)


def message_frame(spark, values, topic="payments", start_ts=dt.datetime(2026, 10, 1)):
    rows = [(topic, 0, i, start_ts + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def wire(row: dict) -> str:
    return json.dumps({k: row[f] for k, f in zip(WIRE_KEYS, TRANSACTION_FIELDS)})


def _fix(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 6)
    if isinstance(x, (list, tuple)):
        return tuple(_fix(v) for v in x)
    return x


def normalize(rows):
    fixed = [tuple(_fix(v) for v in r) for r in rows]
    return sorted(fixed, key=lambda r: tuple((v is None, str(v)) for v in r))
