"""Table schemas and the wire names of payment messages.

All card, cvv, zip and phone values are text so that leading zeros survive.
Columns are snake_case; the camelCase names appear only on the wire.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 transaction fields, in message and file order.
TRANSACTION_FIELDS = (
    "name_on_card",
    "card",
    "cvv",
    "expiration",
    "phone",
    "email",
    "billing_name",
    "billing_address",
    "billing_address2",
    "billing_city",
    "billing_country",
    "billing_state",
    "billing_zip",
    "shipping_address",
    "shipping_address2",
    "shipping_city",
    "shipping_country",
    "shipping_state",
    "shipping_zip",
)

# JSON keys of the current 19-field message, in the same order as above.
WIRE_KEYS = (
    "nameOnCard",
    "card",
    "cvv",
    "expiration",
    "phone",
    "email",
    "billingName",
    "billingAddress",
    "billingAddress2",
    "billingCity",
    "billingCountry",
    "billingState",
    "billingZip",
    "shippingAddress",
    "shippingAddress2",
    "shippingCity",
    "shippingCountry",
    "shippingState",
    "shippingZip",
)

WIRE_TO_FIELD = dict(zip(WIRE_KEYS, TRANSACTION_FIELDS))
FIELD_TO_WIRE = dict(zip(TRANSACTION_FIELDS, WIRE_KEYS))

# The older 12-field message: its JSON keys and the columns they fill.
SHORT_WIRE_KEYS = (
    "name",
    "card",
    "cvv",
    "expiration",
    "billingAddress",
    "billingCountry",
    "billingState",
    "billingZip",
    "shippingAddress",
    "shippingCountry",
    "shippingState",
    "shippingZip",
)
SHORT_FIELDS = (
    "name_on_card",
    "card",
    "cvv",
    "expiration",
    "billing_address",
    "billing_country",
    "billing_state",
    "billing_zip",
    "shipping_address",
    "shipping_country",
    "shipping_state",
    "shipping_zip",
)

# Topic names of the two message formats.
PAYMENTS_TOPIC = "payments"
LEGACY_TOPIC = "payments_v1"

# Coordinates that identify one message record.
MESSAGE_KEY = ("topic", "kafka_partition", "msg_offset")


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TRANSACTION = T.StructType(_strings(*TRANSACTION_FIELDS))

CHECKOUTS = T.StructType(
    [
        T.StructField("checkout_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        *_strings(
            "name_on_card", "card", "cvv", "expiration", "phone", "email",
            "first_name", "last_name", "billing_address", "billing_address2",
            "billing_city", "billing_country", "billing_state", "billing_zip",
        ),
        T.StructField("billing_is_shipping", T.BooleanType()),
        *_strings(
            "shipping_address", "shipping_address2", "shipping_city",
            "shipping_country", "shipping_state", "shipping_zip",
        ),
    ]
)

REPLAY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CARDS = T.StructType(
    [T.StructField("card_id", T.LongType()), *_strings("card", "expiration", "cvv", "zip")]
)

CARDHOLDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        *_strings("first_name", "last_name", "phone", "email", "credit"),
    ]
)

ADDRESSES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        *_strings(
            "ship_address", "ship_city", "ship_state", "ship_zip", "ship_country",
            "bill_address", "bill_city", "bill_state", "bill_zip", "bill_country",
        ),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("detail", T.StringType()),
    ]
)

CARD_ISSUES = T.StructType(
    [
        T.StructField("issue_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        *_strings("expiration", "cvv"),
        T.StructField("replaced_at", T.TimestampType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
    ]
)

PURCHASE_OUTCOMES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "messages": MESSAGES,
    "checkouts": CHECKOUTS,
    "replay_lines": REPLAY_LINES,
    "cards": CARDS,
    "cardholders": CARDHOLDERS,
    "addresses": ADDRESSES,
    "fraud_history": HISTORY,
    "criminal_history": HISTORY,
    "chargeback_history": HISTORY,
    "card_issues": CARD_ISSUES,
    "purchases": PURCHASES,
    "purchase_outcomes": PURCHASE_OUTCOMES,
}

HISTORY_TABLES = ("fraud_history", "criminal_history", "chargeback_history")
