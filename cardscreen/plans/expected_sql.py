"""Expected results of the jobs, stated as SQL (DuckDB dialect).

Each constant is one query over views named after the tables (``messages``,
``cards``, ...). They are written independently of the Spark code: the
checksums are digit sums rather than ``luhn_check``, and JSON is read with
DuckDB's own functions. The tests run them in DuckDB and compare the rows with
the Spark jobs. ``{as_of}`` stands for the business date; :func:`render`
fills it in.
"""

from __future__ import annotations

import datetime as _dt

from cardscreen.rules import resolve_as_of
from cardscreen.schemas import SHORT_FIELDS, SHORT_WIRE_KEYS, TRANSACTION_FIELDS, WIRE_KEYS


def render(sql: str, as_of: _dt.date | str | None = None) -> str:
    """SQL with ``{as_of}`` replaced by a DATE literal (default: today, UTC)."""
    return sql.replace("{as_of}", f"DATE '{resolve_as_of(as_of).isoformat()}'")


def _keys_list(keys) -> str:
    return "[" + ", ".join(f"'{k}'" for k in keys) + "]"


def _fields(keys, fields) -> str:
    by_field = dict(zip(fields, keys))
    out = []
    for f in TRANSACTION_FIELDS:
        if f in by_field:
            out.append(f"coalesce(value->>'$.{by_field[f]}', '') AS {f}")
        else:
            out.append(f"'' AS {f}")
    return ",\n    ".join(out)


# A JSON object; try() keeps DuckDB from raising on text that is not JSON.
_IS_OBJECT = "coalesce(value IS NOT NULL AND json_valid(value) AND try(json_type(value)) = 'OBJECT', false)"


def _accepted(keys) -> str:
    return f"({_IS_OBJECT} AND coalesce(list_has_all(try(json_keys(value)), {_keys_list(keys)}), false))"


def _ingest(topic: str, keys, fields) -> str:
    return f"""
  SELECT topic, kafka_partition, msg_offset, msg_ts,
    {_fields(keys, fields)}
  FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, value FROM messages WHERE topic = '{topic}')
  WHERE {_accepted(keys)}"""


def _rejects(topic: str, keys) -> str:
    return f"""
  SELECT topic, kafka_partition, msg_offset, value,
    CASE WHEN {_IS_OBJECT} THEN 'missing_key' ELSE 'malformed' END AS reason
  FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM messages WHERE topic = '{topic}')
  WHERE NOT ({_accepted(keys)})"""


# Accepted records of the 19-field topic, one row per distinct coordinates.
INGEST_JSON_ROWS = _ingest("payments", WIRE_KEYS, TRANSACTION_FIELDS)
# Accepted records of the 12-field topic, widened with ''.
INGEST_JSON_SHORT_ROWS = _ingest("payments_v1", SHORT_WIRE_KEYS, SHORT_FIELDS)
INGEST_JSON_REJECTS = _rejects("payments", WIRE_KEYS)
INGEST_JSON_SHORT_REJECTS = _rejects("payments_v1", SHORT_WIRE_KEYS)

_TXN_COLUMNS = ", ".join(("topic", "kafka_partition", "msg_offset", *TRANSACTION_FIELDS))

INGEST_JSON = f"SELECT {_TXN_COLUMNS} FROM ({INGEST_JSON_ROWS})"
INGEST_JSON_SHORT = f"SELECT {_TXN_COLUMNS} FROM ({INGEST_JSON_SHORT_ROWS})"
INGEST_MIXED_TOPICS = f"SELECT {_TXN_COLUMNS} FROM ({INGEST_JSON_ROWS} UNION ALL {INGEST_JSON_SHORT_ROWS})"
SQL_OVER_TRANSACTIONS = INGEST_JSON


def _nz(c: str) -> str:
    return f"coalesce({c}, '')"


def _match(c: str, pattern: str) -> str:
    return f"regexp_full_match({_nz(c)}, '{pattern}')"


def _digit_sum(c: str, double_even: bool) -> str:
    """Mod-10 digit sum of a 16-character digit string ``c``; doubles the even
    positions (1-based, from the left) or the odd ones."""
    parity = 0 if double_even else 1
    d = f"cast(substr({c}, i, 1) AS INTEGER)"
    return (
        f"list_sum(list_transform(range(1, 17), lambda i: CASE WHEN i % 2 = {parity} "
        f"THEN (2 * {d}) // 10 + (2 * {d}) % 10 ELSE {d} END))"
    )


_STRIPPED_CARD = r"regexp_replace(coalesce(card, ''), '[ \t\n\r\f\x{0B}-]', '', 'g')"

CARD_OK_COMPAT = (
    f"CASE WHEN {_match('card', r'\+?0*[1-9][0-9]{15}')} "
    f"THEN {_digit_sum('right(card, 16)', True)} % 10 = 0 ELSE false END"
)
CARD_OK_STANDARD = (
    f"CASE WHEN regexp_full_match({_STRIPPED_CARD}, '[0-9]{{16}}') "
    f"THEN {_digit_sum(_STRIPPED_CARD, False)} % 10 = 0 ELSE false END"
)
CVV_OK_COMPAT = _match("cvv", r"\+?0*[1-9][0-9]{2}")
CVV_OK_STANDARD = _match("cvv", "[0-9]{3}")
ADDRESS_OK_COMPAT = _match("billing_address", "[0-9]* [^ ]+ [^ ]+ (N|NE|E|SE|S|SW|W|NW) *")
ADDRESS_OK_STANDARD = _match("billing_address", "[0-9]+( [^ ]+){2,}")
STATE_OK = f"{_nz('billing_state')} <> ''"
COUNTRY_OK = f"{_nz('billing_country')} <> ''"
ZIP_OK_COMPAT = _match("billing_zip", r"\+?0*[1-9][0-9]{4}")
ZIP_OK_STANDARD = _match("billing_zip", "[0-9]{5}")
_EXPIRY_DATE = "make_date(2000 + cast(substr(expiration, 4, 2) AS INTEGER), cast(substr(expiration, 1, 2) AS INTEGER), 1)"
EXPIRY_OK_COMPAT = (
    f"CASE WHEN regexp_full_match({_nz('expiration')}, '(?s)(0[1-9]|1[0-2]).[0-9]{{2}}') "
    f"THEN {_EXPIRY_DATE} >= {{as_of}} ELSE false END"
)
EXPIRY_OK_STANDARD = (
    f"CASE WHEN regexp_full_match({_nz('expiration')}, '(0[1-9]|1[0-2])/[0-9]{{2}}') "
    f"THEN last_day({_EXPIRY_DATE}) >= {{as_of}} ELSE false END"
)

_CHECKS = {
    "compat": [
        ("card", CARD_OK_COMPAT), ("cvv", CVV_OK_COMPAT), ("address", ADDRESS_OK_COMPAT),
        ("state", STATE_OK), ("country", COUNTRY_OK), ("zip", ZIP_OK_COMPAT), ("expiry", EXPIRY_OK_COMPAT),
    ],
    "standard": [
        ("card", CARD_OK_STANDARD), ("cvv", CVV_OK_STANDARD), ("address", ADDRESS_OK_STANDARD),
        ("state", STATE_OK), ("country", COUNTRY_OK), ("zip", ZIP_OK_STANDARD), ("expiry", EXPIRY_OK_STANDARD),
    ],
}


def _fail_reason(rules: str) -> str:
    whens = " ".join(f"WHEN NOT ({cond}) THEN '{name}'" for name, cond in _CHECKS[rules])
    return f"CASE {whens} ELSE NULL END"


PHONE_POINTS_COMPAT = f"CASE WHEN regexp_full_match(replace({_nz('phone')}, '-', ''), '\\+?0*[1-9][0-9]{{9}}') THEN 5 ELSE 0 END"
PHONE_POINTS_STANDARD = f"CASE WHEN regexp_full_match(replace({_nz('phone')}, '-', ''), '[0-9]{{10}}') THEN 5 ELSE 0 END"
NAME_POINTS = f"CASE WHEN {_nz('name_on_card')} <> '' THEN 5 ELSE 0 END"
EMAIL_POINTS = f"CASE WHEN {_nz('email')} <> '' THEN 5 ELSE 0 END"
MISMATCH_POINTS = (
    f"CASE WHEN {_nz('shipping_country')} <> '' AND {_nz('shipping_country')} <> {_nz('billing_country')} "
    "THEN -5 ELSE 0 END"
)


def _base(rules: str) -> str:
    phone = PHONE_POINTS_COMPAT if rules == "compat" else PHONE_POINTS_STANDARD
    return f"(80 + {NAME_POINTS} + {phone} + {EMAIL_POINTS} + {MISMATCH_POINTS})"


def _verdict(rules: str, source: str, key: str = "topic, kafka_partition, msg_offset") -> str:
    return f"""
SELECT {key}, score, score >= 80 AS is_valid, fail_reason FROM (
  SELECT {key}, fail_reason, CASE WHEN fail_reason IS NULL THEN base ELSE 0 END AS score FROM (
    SELECT {key}, {_fail_reason(rules)} AS fail_reason, {_base(rules)} AS base FROM ({source})))"""


SCORE_TRANSACTIONS = _verdict("compat", INGEST_JSON)
SCORE_TRANSACTIONS_STANDARD = _verdict("standard", INGEST_JSON)
SCORE_LEGACY_MESSAGES = _verdict("compat", INGEST_JSON_SHORT)

_KEY = "topic, kafka_partition, msg_offset"

AUDIT_CARD_NUMBERS = f"SELECT {_KEY}, {CARD_OK_COMPAT} AS card_ok_compat, {CARD_OK_STANDARD} AS card_ok_standard FROM ({INGEST_JSON})"
AUDIT_CVV = f"SELECT {_KEY}, {CVV_OK_COMPAT} AS cvv_ok_compat, {CVV_OK_STANDARD} AS cvv_ok_standard FROM ({INGEST_JSON})"
AUDIT_ADDRESSES = (
    f"SELECT {_KEY}, {ADDRESS_OK_COMPAT} AS address_ok_compat, {ADDRESS_OK_STANDARD} AS address_ok_standard "
    f"FROM ({INGEST_JSON})"
)
AUDIT_ZIP = f"SELECT {_KEY}, {ZIP_OK_COMPAT} AS zip_ok_compat, {ZIP_OK_STANDARD} AS zip_ok_standard FROM ({INGEST_JSON})"
AUDIT_EXPIRY = (
    f"SELECT {_KEY}, {EXPIRY_OK_COMPAT} AS expiry_ok_compat, {EXPIRY_OK_STANDARD} AS expiry_ok_standard "
    f"FROM ({INGEST_JSON})"
)
AUDIT_REQUIRED_FIELDS = f"""
SELECT {_KEY}, card_present, state_present, country_present, expiry_present,
  card_present AND state_present AND country_present AND expiry_present AS all_present
FROM (SELECT {_KEY}, {_nz('card')} <> '' AS card_present, {STATE_OK} AS state_present,
        {COUNTRY_OK} AS country_present, {_nz('expiration')} <> '' AS expiry_present FROM ({INGEST_JSON}))"""
BASIC_GATE = f"""
SELECT {_KEY}, fail_reason_compat IS NULL AS gate_ok_compat, fail_reason_compat,
  fail_reason_standard IS NULL AS gate_ok_standard, fail_reason_standard
FROM (SELECT {_KEY}, {_fail_reason('compat')} AS fail_reason_compat,
        {_fail_reason('standard')} AS fail_reason_standard FROM ({INGEST_JSON}))"""
IDENTITY_POINTS = (
    f"SELECT {_KEY}, {NAME_POINTS} AS name_points, {PHONE_POINTS_COMPAT} AS phone_points, "
    f"{EMAIL_POINTS} AS email_points FROM ({INGEST_JSON})"
)
COUNTRY_MISMATCH = f"SELECT {_KEY}, {MISMATCH_POINTS} AS points FROM ({INGEST_JSON})"

FAIL_REASON_SUMMARY = f"""
SELECT fail_reason, score, score >= 80 AS is_valid, count(*) AS n
FROM ({SCORE_TRANSACTIONS}) GROUP BY fail_reason, score"""

RULE_SET_DIFF = f"""
SELECT c.topic, c.kafka_partition, c.msg_offset, c.score AS score_compat, s.score AS score_standard,
  c.fail_reason AS fail_reason_compat, s.fail_reason AS fail_reason_standard
FROM ({SCORE_TRANSACTIONS}) c JOIN ({SCORE_TRANSACTIONS_STANDARD}) s USING (topic, kafka_partition, msg_offset)
WHERE c.score <> s.score"""

REJECT_REASONS = f"""
SELECT topic, reason, count(*) AS n FROM ({INGEST_JSON_REJECTS} UNION ALL {INGEST_JSON_SHORT_REJECTS})
GROUP BY topic, reason"""

_CARD_KEY = f"nullif({_STRIPPED_CARD}, '')"

CARD_ATTEMPT_SUMMARY = f"""
WITH s AS (
  SELECT t.topic, t.kafka_partition, t.msg_offset, t.msg_ts, t.card, t.cvv, t.expiration, v.is_valid
  FROM ({INGEST_JSON_ROWS}) t JOIN ({SCORE_TRANSACTIONS}) v USING (topic, kafka_partition, msg_offset)
)
SELECT {_CARD_KEY} AS card, count(*) AS attempts, count(*) FILTER (WHERE is_valid) AS valid_attempts,
  count(DISTINCT cvv) AS distinct_cvvs, count(DISTINCT expiration) AS distinct_expirations,
  min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM s WHERE {_CARD_KEY} IS NOT NULL GROUP BY 1"""

# Exact distinct counts; the Spark job's estimates must lie within 5% of them.
APPROX_DISTINCT_CARDS = f"""
SELECT cast(timezone('UTC', msg_ts) AS DATE) AS day, cast(count(DISTINCT {_CARD_KEY}) AS DOUBLE) AS distinct_cards
FROM ({INGEST_JSON_ROWS}) WHERE {_CARD_KEY} IS NOT NULL GROUP BY 1"""

# Exact heavy hitters at the default share of 1%.
APPROX_TOP_CARDS = f"""
WITH t AS (SELECT {_CARD_KEY} AS card FROM ({INGEST_JSON_ROWS}))
SELECT card, cast(count(*) AS DOUBLE) AS est_count FROM t WHERE card IS NOT NULL GROUP BY card
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)"""

# Exported line of each transaction: quote fields holding ',', '"', CR or LF.
_QUOTED = ", ".join(
    f"CASE WHEN regexp_matches({f}, '[,\"\\r\\n]') THEN '\"' || replace({f}, '\"', '\"\"') || '\"' ELSE {f} END"
    for f in TRANSACTION_FIELDS
)
EXPORT_DELIMITED = f"SELECT {_KEY}, concat_ws(',', {_QUOTED}) AS line FROM ({INGEST_JSON})"

PREVIEW_ROWS = f"""
SELECT {_KEY}, card, name_on_card FROM ({INGEST_JSON})
ORDER BY topic, kafka_partition, msg_offset LIMIT 5"""

SLICE_ROWS = f"""
SELECT {_KEY}, card, name_on_card FROM ({INGEST_JSON})
ORDER BY topic, kafka_partition, msg_offset LIMIT 1 OFFSET 0"""

PROJECT_MATCH_FLAG = (
    f"SELECT {_KEY}, billing_country AS value, billing_country IS NOT DISTINCT FROM 'US' AS matches "
    f"FROM ({INGEST_JSON})"
)

# Scored rows as the live scorer appends them: phone without dashes.
_SCORED_ROWS = f"""
SELECT t.*, v.score, v.is_valid, v.fail_reason
FROM (SELECT {_KEY}, {", ".join(f if f != "phone" else "replace(phone, '-', '') AS phone" for f in TRANSACTION_FIELDS)}
      FROM ({INGEST_JSON})) t
JOIN ({SCORE_TRANSACTIONS}) v USING (topic, kafka_partition, msg_offset)"""

SINK_SCORED_CSV = f"SELECT {', '.join(TRANSACTION_FIELDS)}, score, is_valid FROM ({_SCORED_ROWS})"
SINK_TOPIC_ROWS = (
    f"SELECT '[' || concat_ws(',', {', '.join(TRANSACTION_FIELDS)}, cast(score AS VARCHAR), "
    f"CASE WHEN is_valid THEN 'true' ELSE 'false' END) || ']' AS value FROM ({_SCORED_ROWS})"
)
REDACT_SCORED = (
    f"SELECT {_KEY}, right(regexp_replace(card, '[^0-9]', '', 'g'), 4) AS card, '' AS cvv, score, is_valid "
    f"FROM ({_SCORED_ROWS})"
)

# ---- lookup tables ---------------------------------------------------------

_CARD_NUMBER = r"regexp_replace(card, '[ \t\n\r\f\x{0B}-]', '', 'g')"
_EXPIRY_MMYY = (
    "CASE WHEN regexp_full_match(expiration, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN lpad(regexp_extract(expiration, '^([0-9]{1,2})/', 1), 2, '0') || '/' || right(expiration, 2) "
    "WHEN regexp_full_match(expiration, '[0-9]{2}/[0-9]{2}') THEN expiration END"
)
LOAD_CARDS = f"SELECT card_id, {_CARD_NUMBER} AS card, {_EXPIRY_MMYY} AS expiration, cvv, zip FROM cards"
NORMALIZE_CARD_NUMBERS = f"SELECT card_id, {_CARD_NUMBER} AS card FROM cards"
NORMALIZE_EXPIRY = f"SELECT card_id, {_EXPIRY_MMYY} AS expiration FROM cards"
LOAD_CARDHOLDERS = """
SELECT id, card_id, first_name, last_name, replace(phone, '-', '') AS phone, email,
  CASE WHEN regexp_full_match(trim(credit, ' '), '[0-9]{1,9}') THEN cast(trim(credit, ' ') AS INTEGER) END AS credit
FROM cardholders"""
NORMALIZE_PHONES = "SELECT id, replace(phone, '-', '') AS phone FROM cardholders"
LOAD_ADDRESSES = """
SELECT id, card_id, ship_address, ship_city, ship_state, ship_zip, ship_country,
  bill_address, bill_city, bill_state, bill_zip, bill_country FROM addresses"""


def _load_history(table: str) -> str:
    return f"SELECT id, card_id, detail, coalesce(detail, '') <> '' AS is_event FROM {table}"


LOAD_FRAUD_HISTORY = _load_history("fraud_history")
LOAD_CRIMINAL_HISTORY = _load_history("criminal_history")
LOAD_CHARGEBACK_HISTORY = _load_history("chargeback_history")

_CREDIT_BANDS = (
    "CASE WHEN credit BETWEEN 550 AND 850 THEN 5 {above} WHEN credit >= 500 THEN 4 WHEN credit >= 450 THEN 3 "
    "WHEN credit >= 400 THEN 2 WHEN credit >= 350 THEN 1 ELSE 0 END"
)
CREDIT_POINTS_COMPAT = _CREDIT_BANDS.format(above="")
CREDIT_POINTS_STANDARD = _CREDIT_BANDS.format(above="WHEN credit > 850 THEN 0")
CREDIT_POINTS = (
    f"SELECT id, card_id, credit, {CREDIT_POINTS_COMPAT} AS points_compat, "
    f"{CREDIT_POINTS_STANDARD} AS points_standard FROM ({LOAD_CARDHOLDERS})"
)

_LATEST_EXPIRY = (
    "expiration IS NULL, cast(substr(expiration, 4, 2) AS INTEGER) DESC, cast(substr(expiration, 1, 2) AS INTEGER) DESC"
)


def _count_events(table: str, name: str) -> str:
    return f"SELECT card_id, count(*) FILTER (WHERE is_event) AS {name} FROM ({_load_history(table)}) GROUP BY card_id"


CARD_PROFILES = f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY {_LATEST_EXPIRY},
      card DESC NULLS LAST, cvv DESC NULLS LAST, zip DESC NULLS LAST) AS rn FROM ({LOAD_CARDS})) WHERE rn = 1),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY id DESC) AS rn
      FROM ({LOAD_CARDHOLDERS})) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY id DESC) AS rn
      FROM addresses) WHERE rn = 1),
f AS ({_count_events('fraud_history', 'n')}),
r AS ({_count_events('criminal_history', 'n')}),
b AS ({_count_events('chargeback_history', 'n')})
SELECT c.card_id, c.card, c.expiration, c.cvv, c.zip, h.first_name, h.last_name, h.phone, h.email, h.credit,
  a.bill_address, a.bill_city, a.bill_state, a.bill_zip, a.bill_country, a.ship_address, a.ship_country,
  coalesce(f.n, 0) AS fraud_count, coalesce(r.n, 0) AS criminal_count, coalesce(b.n, 0) AS chargeback_count
FROM c LEFT JOIN h USING (card_id) LEFT JOIN a USING (card_id) LEFT JOIN f USING (card_id)
  LEFT JOIN r USING (card_id) LEFT JOIN b USING (card_id)"""
MATERIALIZE_CARD_PROFILES = CARD_PROFILES

HISTORY_PENALTIES = f"""
SELECT card_id,
  CASE WHEN coalesce(b.n, 0) > 0 THEN -10 ELSE 0 END AS chargeback_penalty,
  CASE WHEN coalesce(r.n, 0) > 0 THEN -10 ELSE 0 END AS criminal_penalty,
  coalesce(f.n, 0) > 0 AS fraud_halves
FROM (SELECT DISTINCT card_id FROM cards) c
  LEFT JOIN ({_count_events('fraud_history', 'n')}) f USING (card_id)
  LEFT JOIN ({_count_events('criminal_history', 'n')}) r USING (card_id)
  LEFT JOIN ({_count_events('chargeback_history', 'n')}) b USING (card_id)"""

REPEAT_CHARGEBACKS = f"""
SELECT card_id, chargeback_count FROM (
  SELECT card_id, count(*) AS chargeback_count FROM ({LOAD_CHARGEBACK_HISTORY}) WHERE is_event GROUP BY card_id)
WHERE chargeback_count >= 3"""

CARD_WATCHLIST = f"""
SELECT card_id, fraud_count > 0 AS has_fraud, criminal_count > 0 AS has_criminal,
  chargeback_count >= 3 AS repeat_chargebacks
FROM ({CARD_PROFILES}) WHERE fraud_count > 0 OR criminal_count > 0 OR chargeback_count >= 3"""

JOIN_CARD_RECORDS = f"""
SELECT c.card_id, c.card, h.id AS holder_id, a.id AS address_id, f.id AS fraud_id, r.id AS criminal_id,
  b.id AS chargeback_id
FROM ({LOAD_CARDS}) c JOIN cardholders h USING (card_id) JOIN addresses a USING (card_id)
  JOIN fraud_history f USING (card_id) JOIN criminal_history r USING (card_id) JOIN chargeback_history b USING (card_id)"""

COUNT_CARD_RECORDS = f"SELECT count(*) AS n FROM ({JOIN_CARD_RECORDS})"

ASSIGN_ROW_IDS = f"SELECT card_id, row_number() OVER (ORDER BY card_id) - 1 AS row_id FROM ({CARD_PROFILES})"


def _extended(source: str, key: str) -> str:
    """Extended verdict of rows holding transaction fields, card_known,
    credit and the three history counts."""
    passed = (
        f"CASE WHEN card_known THEN ((base + {CREDIT_POINTS_COMPAT} "
        "+ CASE WHEN chargeback_count > 0 THEN -10 ELSE 0 END + CASE WHEN criminal_count > 0 THEN -10 ELSE 0 END) "
        "// CASE WHEN fraud_count > 0 THEN 2 ELSE 1 END) ELSE base END"
    )
    return f"""
SELECT {key}, score, score >= 80 AS is_valid, fail_reason FROM (
  SELECT {key}, fail_reason, CASE WHEN fail_reason IS NULL THEN {passed} ELSE 0 END AS score FROM (
    SELECT *, {_fail_reason('compat')} AS fail_reason, {_base('compat')} AS base FROM ({source})))"""


SCORE_CARD_PORTFOLIO = _extended(
    f"""SELECT card_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name_on_card,
      coalesce(card, '') AS card, coalesce(cvv, '') AS cvv, coalesce(expiration, '') AS expiration,
      coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(bill_address, '') AS billing_address,
      coalesce(bill_state, '') AS billing_state, coalesce(bill_zip, '') AS billing_zip,
      coalesce(bill_country, '') AS billing_country, coalesce(ship_country, '') AS shipping_country,
      true AS card_known, credit, fraud_count, criminal_count, chargeback_count
    FROM ({CARD_PROFILES})""",
    "card_id",
)

SCORE_PORTFOLIO_SUMMARY = f"""
SELECT fail_reason, score, score >= 80 AS is_valid, count(*) AS n FROM ({SCORE_CARD_PORTFOLIO})
GROUP BY fail_reason, score"""

_PROFILE_BY_CARD = f"""
SELECT * FROM (
  SELECT card AS profile_card, card_id, credit, fraud_count, criminal_count, chargeback_count,
    row_number() OVER (PARTITION BY card ORDER BY {_LATEST_EXPIRY}, card_id DESC) AS rn
  FROM ({CARD_PROFILES}) WHERE coalesce(card, '') <> '') WHERE rn = 1"""

_ENRICHED = f"""
SELECT t.*, p.profile_card IS NOT NULL AS card_known, p.card_id, p.credit,
  coalesce(p.fraud_count, 0) AS fraud_count, coalesce(p.criminal_count, 0) AS criminal_count,
  coalesce(p.chargeback_count, 0) AS chargeback_count
FROM ({INGEST_JSON}) t LEFT JOIN ({_PROFILE_BY_CARD}) p ON nullif({_STRIPPED_CARD}, '') = p.profile_card"""

ENRICH_TRANSACTIONS = (
    f"SELECT {_KEY}, card_id, card_known, credit, fraud_count, criminal_count, chargeback_count FROM ({_ENRICHED})"
)
UNKNOWN_CARD_TRANSACTIONS = f"SELECT {_KEY}, card FROM ({_ENRICHED}) WHERE NOT card_known"
SCORE_EXTENDED = f"""
SELECT s.topic, s.kafka_partition, s.msg_offset, e.card_id, e.card_known, s.score, s.is_valid, s.fail_reason
FROM ({_extended(_ENRICHED, _KEY)}) s JOIN ({_ENRICHED}) e USING (topic, kafka_partition, msg_offset)"""

MATCH_KNOWN_ADDRESSES = f"""
WITH t AS (
  SELECT {_KEY}, card_known, card_id,
    lower(trim(CASE WHEN shipping_address <> '' THEN shipping_address ELSE billing_address END, ' ')) AS street,
    lower(trim(CASE WHEN shipping_address <> '' THEN shipping_zip ELSE billing_zip END, ' ')) AS zip
  FROM ({_ENRICHED})),
k AS (
  SELECT DISTINCT card_id, lower(trim(street, ' ')) AS street, lower(trim(coalesce(zip, ''), ' ')) AS zip FROM (
    SELECT card_id, ship_address AS street, ship_zip AS zip FROM addresses
    UNION ALL SELECT card_id, bill_address, bill_zip FROM addresses) WHERE coalesce(street, '') <> '')
SELECT {_KEY}, card_known,
  card_known AND EXISTS (SELECT 1 FROM k WHERE k.card_id = t.card_id AND k.street = t.street AND k.zip = t.zip)
    AS ship_address_known
FROM t"""

# ---- checkouts ---------------------------------------------------------------

_FORM_SPACE = r"[\t\n\x{0B}\f\r\x{FEFF}\x{2028}\x{2029}\p{Zs}]"


def _form_trim(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^{_FORM_SPACE}+|{_FORM_SPACE}+$', '', 'g')"


_CHECKOUT_TEXT = [f for f in TRANSACTION_FIELDS if f != "billing_name"]
_CHECKOUT_ONCE = "(SELECT DISTINCT * FROM checkouts)"
NORMALIZE_CHECKOUT = f"""
SELECT checkout_id, {", ".join(f"{_form_trim(f)} AS {f}" for f in _CHECKOUT_TEXT[:6])},
  {_form_trim('first_name')} || ' ' || {_form_trim('last_name')} AS billing_name,
  {", ".join(f"{_form_trim(f)} AS {f}" for f in _CHECKOUT_TEXT[6:])}, billing_is_shipping
FROM {_CHECKOUT_ONCE}"""

_SHIP = ["address", "address2", "city", "country", "state", "zip"]
DEFAULT_SHIPPING = f"""
SELECT checkout_id, {", ".join(
    f"CASE WHEN coalesce(billing_is_shipping, true) THEN billing_{s} ELSE shipping_{s} END AS shipping_{s}"
    for s in _SHIP)}
FROM ({NORMALIZE_CHECKOUT})"""

_FORM_OK = {
    "phone_ok": "coalesce(phone, '') = '' OR regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{4}')",
    "email_ok": "coalesce(email, '') = '' OR regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}')",
    "expiry_ok": "coalesce(expiration, '') = '' OR regexp_full_match(expiration, '[0-9]{2}/[0-9]{2}')",
}
AUDIT_FORM_FORMATS = f"""
SELECT checkout_id, phone_ok, email_ok, expiry_ok, phone_ok AND email_ok AND expiry_ok AS form_ok FROM (
  SELECT checkout_id, {", ".join(f"coalesce({c}, false) AS {n}" for n, c in _FORM_OK.items())}
  FROM {_CHECKOUT_ONCE})"""

_SENT_CHECKOUTS = f"""
SELECT n.checkout_id, {", ".join(f"n.{f}" for f in TRANSACTION_FIELDS if not f.startswith("shipping_"))},
  {", ".join(f"d.shipping_{s}" for s in _SHIP)}
FROM ({NORMALIZE_CHECKOUT}) n JOIN ({DEFAULT_SHIPPING}) d USING (checkout_id)
  JOIN ({AUDIT_FORM_FORMATS}) a USING (checkout_id) WHERE a.form_ok"""
SCORE_CHECKOUTS = _verdict("compat", _SENT_CHECKOUTS, key="checkout_id")

# ---- replay files -------------------------------------------------------------

SCAN_DELIMITED_TEXT = (
    "SELECT file_name, line_no, string_split(value, ',') AS fields, "
    "cast(len(string_split(value, ',')) AS INTEGER) AS n_fields FROM replay_lines"
)
SCAN_SKIP_HEADER = "SELECT file_name, line_no, value FROM replay_lines WHERE line_no <> 1"

_REPLAY_SPLIT = """
SELECT file_name, line_no, value, string_split(regexp_replace(value, '\\r$', ''), ',') AS f
FROM replay_lines WHERE line_no <> 1 AND NOT regexp_full_match(value, ' *')"""
_SHORT_POS = {f: i + 1 for i, f in enumerate(SHORT_FIELDS)}
INGEST_DELIMITED = f"""
SELECT file_name, line_no, {", ".join(
    f"CASE WHEN len(f) = 19 THEN f[{i + 1}] ELSE {f'f[{_SHORT_POS[fld]}]' if fld in _SHORT_POS else chr(39) * 2} END AS {fld}"
    for i, fld in enumerate(TRANSACTION_FIELDS))}
FROM ({_REPLAY_SPLIT}) WHERE len(f) IN (19, 12)"""
SCORE_REPLAY_FILE = _verdict("compat", INGEST_DELIMITED, key="file_name, line_no")

# ---- identity links ---------------------------------------------------------------

_DIGITS = "regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')"
LINK_SHARED_IDENTITIES = f"""
WITH RECURSIVE h AS ({LOAD_CARDHOLDERS}),
k AS (
  SELECT DISTINCT card_id, key FROM (
    SELECT card_id, 'e:' || lower(trim(email, ' ')) AS key FROM h WHERE coalesce(trim(email, ' '), '') <> ''
    UNION ALL
    SELECT card_id, 'p:' || right({_DIGITS}, 10) FROM h WHERE length({_DIGITS}) >= 10)),
e AS (SELECT DISTINCT a.card_id AS src, b.card_id AS dst FROM k a JOIN k b USING (key)),
r(card_id, label) AS (
  SELECT DISTINCT card_id, card_id FROM h
  UNION
  SELECT e.dst, r.label FROM r JOIN e ON r.card_id = e.src),
c AS (SELECT card_id, min(label) AS component_id FROM r GROUP BY card_id)
SELECT card_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c"""

# ---- streams: their final output over the whole table ------------------------------

STREAM_SOURCE = """
SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, value FROM messages
WHERE topic IN ('payments', 'payments_v1')"""
STREAM_SCORE = f"SELECT {_KEY}, {', '.join(TRANSACTION_FIELDS)}, score, is_valid, fail_reason FROM ({_SCORED_ROWS})"
STREAM_FOREACH_BATCH = SCORE_TRANSACTIONS
STREAM_SCORE_ENRICHED = SCORE_EXTENDED
STREAM_PUBLISH_VERDICTS = SINK_TOPIC_ROWS

_OUTCOMES = f"""
SELECT topic, kafka_partition, msg_offset, msg_ts, CASE WHEN is_valid THEN 'valid' ELSE 'invalid' END AS outcome
FROM ({INGEST_JSON_ROWS}) JOIN ({SCORE_TRANSACTIONS}) USING (topic, kafka_partition, msg_offset)
UNION ALL
SELECT r.topic, r.kafka_partition, r.msg_offset, m.msg_ts, 'rejected'
FROM ({INGEST_JSON_REJECTS}) r
JOIN (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts FROM messages) m
  USING (topic, kafka_partition, msg_offset)"""
STREAM_VALIDITY_COUNTS = f"SELECT outcome, count(*) AS n FROM ({_OUTCOMES}) GROUP BY outcome"
WINDOWED_VERDICT_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', msg_ts)) AS window_start,
  time_bucket(INTERVAL 1 HOUR, timezone('UTC', msg_ts)) + INTERVAL 1 HOUR AS window_end,
  count(*) FILTER (WHERE outcome = 'valid') AS n_valid, count(*) FILTER (WHERE outcome = 'invalid') AS n_invalid,
  count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected
FROM ({_OUTCOMES}) GROUP BY 1, 2"""
BATCH_WORD_COUNT = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM (
    SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM messages)
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, ' +'))
GROUP BY word"""

CARD_TESTING_BURSTS = f"""
WITH s AS (
  SELECT t.msg_ts, {_CARD_KEY} AS card, t.cvv, t.expiration, v.is_valid
  FROM ({INGEST_JSON_ROWS}) t JOIN ({SCORE_TRANSACTIONS}) v USING (topic, kafka_partition, msg_offset)
)
SELECT cast(timezone('UTC', msg_ts) AS DATE)::TIMESTAMP AS window_start,
  cast(timezone('UTC', msg_ts) AS DATE)::TIMESTAMP + INTERVAL 1 DAY AS window_end,
  card, count(*) AS attempts, count(*) FILTER (WHERE NOT is_valid) AS failed_attempts,
  count(DISTINCT cvv) AS distinct_cvvs, count(DISTINCT expiration) AS distinct_expirations
FROM s WHERE card IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 5"""

STREAM_CARD_TESTING_BURSTS = CARD_TESTING_BURSTS
STREAM_CARD_ATTEMPTS = CARD_ATTEMPT_SUMMARY

SHARED_IDENTITY_SCORES = f"""
SELECT s.topic, s.kafka_partition, s.msg_offset, s.card_id,
  CASE WHEN s.card_known THEN coalesce(l.component_size, 1) END AS ring_size, s.score, s.is_valid, s.fail_reason
FROM ({SCORE_EXTENDED}) s LEFT JOIN ({LINK_SHARED_IDENTITIES}) l USING (card_id)"""

REJECT_REASONS_BY_HOUR = f"""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', m.msg_ts)) AS window_start,
  time_bucket(INTERVAL 1 HOUR, timezone('UTC', m.msg_ts)) + INTERVAL 1 HOUR AS window_end,
  r.topic, r.reason, count(*) AS n
FROM ({INGEST_JSON_REJECTS} UNION ALL {INGEST_JSON_SHORT_REJECTS}) r
JOIN (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts FROM messages) m
  USING (topic, kafka_partition, msg_offset)
GROUP BY 1, 2, 3, 4"""
STREAM_REJECT_REASONS_BY_HOUR = REJECT_REASONS_BY_HOUR

REISSUED_CARD_ATTEMPTS = f"""
WITH c AS (SELECT * FROM ({LOAD_CARDS}) WHERE expiration IS NOT NULL AND coalesce(card, '') <> ''),
l AS (
  SELECT card_id, expiration AS latest_expiration FROM (
    SELECT card_id, expiration, row_number() OVER (PARTITION BY card_id ORDER BY
      cast(substr(expiration, 4, 2) AS INTEGER) DESC, cast(substr(expiration, 1, 2) AS INTEGER) DESC) AS rn
    FROM c) WHERE rn = 1),
n AS (SELECT card_id FROM c GROUP BY card_id HAVING count(DISTINCT expiration) > 1),
o AS (SELECT DISTINCT c.card_id, c.card, c.expiration, l.latest_expiration
      FROM c JOIN n USING (card_id) JOIN l USING (card_id) WHERE c.expiration <> l.latest_expiration)
SELECT DISTINCT t.topic, t.kafka_partition, t.msg_offset, o.card_id, t.expiration, o.latest_expiration
FROM (SELECT *, {_CARD_KEY} AS txn_card FROM ({INGEST_JSON})) t
JOIN o ON t.txn_card = o.card AND t.expiration = o.expiration"""

# ---- purchases, addresses and card details --------------------------------------------

_DATED_PURCHASES = f"""
SELECT p.purchase_id, p.merchant_id, p.amount_cents, nullif({_STRIPPED_CARD}, '') AS number, t.msg_ts
FROM purchases p JOIN ({INGEST_JSON_ROWS}) t USING (topic, kafka_partition, msg_offset)
WHERE nullif({_STRIPPED_CARD}, '') IS NOT NULL"""

PURCHASE_VELOCITY = f"""
WITH d AS ({_DATED_PURCHASES})
SELECT a.purchase_id,
  count(*) FILTER (b.msg_ts BETWEEN a.msg_ts - INTERVAL 1 HOUR AND a.msg_ts) AS purchases_1h,
  sum(coalesce(b.amount_cents, 0)) FILTER (b.msg_ts BETWEEN a.msg_ts - INTERVAL 1 HOUR AND a.msg_ts) AS cents_1h,
  count(*) FILTER (b.msg_ts BETWEEN a.msg_ts - INTERVAL 24 HOUR AND a.msg_ts) AS purchases_24h,
  sum(coalesce(b.amount_cents, 0)) FILTER (b.msg_ts BETWEEN a.msg_ts - INTERVAL 24 HOUR AND a.msg_ts) AS cents_24h,
  count(DISTINCT b.merchant_id) FILTER (b.msg_ts BETWEEN a.msg_ts - INTERVAL 24 HOUR AND a.msg_ts) AS merchants_24h,
  avg(b.amount_cents) FILTER (b.msg_ts < a.msg_ts) AS mean_cents_before
FROM d a JOIN d b ON a.number = b.number AND b.msg_ts <= a.msg_ts
GROUP BY a.purchase_id"""

COMPROMISED_MERCHANTS = f"""
WITH d AS ({_DATED_PURCHASES}),
f AS (SELECT number, min(msg_ts) AS first_fraud FROM d JOIN purchase_outcomes USING (purchase_id) WHERE is_fraud GROUP BY number)
SELECT merchant_id, count(DISTINCT number) AS cards,
  count(DISTINCT CASE WHEN msg_ts < first_fraud AND msg_ts >= first_fraud - INTERVAL 720 HOUR THEN number END) AS exposed_cards
FROM d LEFT JOIN f USING (number) WHERE merchant_id IS NOT NULL GROUP BY merchant_id"""

_SHIPS = "trim(shipping_address, ' ') <> ''"
DROP_ADDRESSES = f"""
SELECT street, zip, count(DISTINCT number) AS cards, count(*) AS transactions, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM (SELECT nullif({_STRIPPED_CARD}, '') AS number, msg_ts,
    trim(regexp_replace(lower(split_part(CASE WHEN {_SHIPS} THEN shipping_address ELSE billing_address END, ',', 1)), ' +', ' ', 'g'), ' ') AS street,
    trim(split_part(CASE WHEN {_SHIPS} THEN shipping_zip ELSE billing_zip END, '-', 1), ' ') AS zip
  FROM ({INGEST_JSON_ROWS}))
WHERE number IS NOT NULL AND street <> '' GROUP BY street, zip HAVING count(DISTINCT number) >= 3"""

REISSUED_CARD_CVV_ATTEMPTS = f"""
WITH i AS (
  SELECT DISTINCT nullif({_STRIPPED_CARD}, '') AS number, s.* FROM ({LOAD_CARDS}) JOIN (SELECT card_id, issue_id, cvv AS code, replaced_at FROM card_issues) s USING (card_id)),
t AS (SELECT {_KEY}, msg_ts, cvv, nullif({_STRIPPED_CARD}, '') AS number FROM ({INGEST_JSON_ROWS}) WHERE cvv <> '')
SELECT {_KEY}, card_id, issue_id, replaced_at FROM (
  SELECT t.*, i.card_id, i.issue_id, i.replaced_at,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY i.replaced_at DESC, i.issue_id DESC) AS rn
  FROM t JOIN i ON t.number = i.number AND t.cvv = i.code AND i.replaced_at <= t.msg_ts
  WHERE NOT EXISTS (SELECT 1 FROM i x WHERE x.number = t.number AND x.code = t.cvv
    AND (x.replaced_at IS NULL OR x.replaced_at > t.msg_ts)))
WHERE rn = 1"""


def _detail(c: str) -> str:
    return f"nullif(lower(trim({c}, ' ')), '')"


def _zip_detail(c: str) -> str:
    return f"nullif(regexp_replace(split_part({_detail(c)}, '-', 1), '^0+', ''), '')"


def _expiry_detail(c: str) -> str:
    return f"substr({_detail(c)}, 1, 2) || '/' || substr({_detail(c)}, 4)"


def _phone_detail(c: str) -> str:
    digits = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END"


# Each check: the value in the payment, the value on file and its table.
_DETAILS = {
    "cvv": (_detail("cvv"), _detail("cvv"), LOAD_CARDS),
    "expiration": (_expiry_detail("expiration"), _expiry_detail("expiration"), LOAD_CARDS),
    "zip": (_zip_detail("billing_zip"), _zip_detail("zip"), LOAD_CARDS),
    "address": (_detail("billing_address"), _detail("bill_address"), LOAD_ADDRESSES),
    "name": (_detail("name_on_card"), f"nullif(concat_ws(' ', {_detail('first_name')}, {_detail('last_name')}), '')", LOAD_CARDHOLDERS),
    "phone": (_phone_detail("phone"), _phone_detail("phone"), LOAD_CARDHOLDERS),
    "email": (_detail("email"), _detail("email"), LOAD_CARDHOLDERS),
}
_ON_FILE = ", ".join(
    f"f_{k} AS (SELECT card_id, list({stored}) FILTER ({stored} IS NOT NULL) AS on_file_{k} FROM ({table}) GROUP BY card_id)"
    for k, (_, stored, table) in _DETAILS.items()
)
VERIFY_CARD_DETAILS = f"""
WITH {_ON_FILE},
m AS (SELECT {_KEY}, card_id, {", ".join(f"list_contains(on_file_{k}, {said}) AS {k}_match" for k, (said, _, _) in _DETAILS.items())}
  FROM ({_ENRICHED}) {" ".join(f"LEFT JOIN f_{k} USING (card_id)" for k in _DETAILS)} WHERE card_known)
SELECT *, {" + ".join(f"coalesce(NOT {k}_match, false)::INTEGER" for k in _DETAILS)} AS mismatches FROM m"""

# The extended verdict of both topics, each message judged on the UTC day it was sent.
_BOTH_TOPICS = f"({INGEST_JSON_ROWS} UNION ALL {INGEST_JSON_SHORT_ROWS})"
LIVE_SERVICE = SCORE_EXTENDED.replace(f"({INGEST_JSON})", _BOTH_TOPICS).replace(
    "{as_of}", "cast(msg_ts AT TIME ZONE 'UTC' AS DATE)"
)
ANSWER_PAYMENTS = f"""
SELECT topic, kafka_partition, msg_offset, score, is_valid, fail_reason AS reason FROM ({LIVE_SERVICE})
UNION ALL
SELECT topic, kafka_partition, msg_offset, 0, false, reason
FROM ({INGEST_JSON_REJECTS} UNION ALL {INGEST_JSON_SHORT_REJECTS})"""
VERDICT_PERFORMANCE = f"""
WITH s AS (
  SELECT is_fraud, amount_cents, score FROM purchases JOIN purchase_outcomes USING (purchase_id)
    JOIN ({LIVE_SERVICE}) USING (topic, kafka_partition, msg_offset) WHERE is_fraud IS NOT NULL)
SELECT t.score AS threshold,
  count(*) FILTER (is_fraud AND s.score < t.score) AS fraud_rejected,
  count(*) FILTER (is_fraud AND s.score >= t.score) AS fraud_accepted,
  count(*) FILTER (NOT is_fraud AND s.score < t.score) AS good_rejected,
  count(*) FILTER (NOT is_fraud AND s.score >= t.score) AS good_accepted,
  coalesce(sum(amount_cents) FILTER (is_fraud AND s.score >= t.score), 0) AS fraud_accepted_cents
FROM (SELECT DISTINCT score FROM s) t CROSS JOIN s GROUP BY t.score"""

_CONTACTS = f"""
SELECT {_KEY}, msg_ts, nullif({_STRIPPED_CARD}, '') AS card, nullif(lower(trim(email, ' ')), '') AS email,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS phone,
  nullif(trim(regexp_replace(lower(split_part(CASE WHEN {_SHIPS} THEN shipping_address ELSE billing_address END, ',', 1)), ' +', ' ', 'g'), ' '), '') AS address,
  trim(split_part(CASE WHEN {_SHIPS} THEN shipping_zip ELSE billing_zip END, '-', 1), ' ') AS zip
FROM ({INGEST_JSON_ROWS}) WHERE {_STRIPPED_CARD} <> ''"""


def _new_detail(c: str) -> str:
    before = "FROM c e WHERE e.card = c.card AND e.msg_ts < c.msg_ts"
    return f"""CASE WHEN c.{c} IS NOT NULL AND EXISTS (SELECT 1 {before} AND e.{c} IS NOT NULL)
    THEN NOT EXISTS (SELECT 1 {before} AND e.{c} = c.{c}) END AS new_{c}"""


CHANGED_CONTACT_DETAILS = f"""
WITH c AS MATERIALIZED ({_CONTACTS})
SELECT *, coalesce(new_email::INT, 0) + coalesce(new_phone::INT, 0) + coalesce(new_address::INT, 0) AS changes
FROM (SELECT {_KEY}, (SELECT count(*) FROM c e WHERE e.card = c.card AND e.msg_ts < c.msg_ts) AS earlier,
  {_new_detail("email")}, {_new_detail("phone")}, {_new_detail("address")} FROM c)"""

CARDS_LINKED_TO_FRAUD = f"""
WITH c AS MATERIALIZED ({_CONTACTS}),
f AS (SELECT DISTINCT card FROM c JOIN purchases USING (topic, kafka_partition, msg_offset) JOIN purchase_outcomes USING (purchase_id) WHERE is_fraud),
d AS (SELECT card, 'email' AS kind, email AS value, '' AS zip FROM c WHERE email IS NOT NULL
  UNION SELECT card, 'phone', phone, '' FROM c WHERE phone IS NOT NULL
  UNION SELECT card, 'address', address, zip FROM c WHERE address IS NOT NULL),
b AS (SELECT kind, value, zip, count(*) AS n FROM d JOIN f USING (card) GROUP BY ALL)
SELECT card, count(*) AS shared_details, max(n) AS fraud_cards, any_value(last_seen) AS last_seen
FROM d JOIN b USING (kind, value, zip) JOIN (SELECT card, max(msg_ts) AS last_seen FROM c GROUP BY card) USING (card)
WHERE card NOT IN (FROM f) GROUP BY card"""

RECONCILE_PURCHASES = f"""
WITH v AS (
  SELECT topic, kafka_partition, msg_offset, CASE WHEN is_valid THEN 'valid' ELSE 'invalid' END AS verdict FROM ({LIVE_SERVICE})
  UNION ALL SELECT topic, kafka_partition, msg_offset, 'rejected' FROM ({INGEST_JSON_REJECTS} UNION ALL {INGEST_JSON_SHORT_REJECTS})),
p AS (SELECT topic, kafka_partition, msg_offset, count(*) AS purchases, sum(coalesce(amount_cents, 0)) AS charged_cents FROM purchases GROUP BY ALL)
SELECT topic, kafka_partition, msg_offset, coalesce(verdict, 'unknown') AS verdict, coalesce(purchases, 0) AS purchases,
  coalesce(charged_cents, 0) AS charged_cents
FROM v FULL JOIN p USING (topic, kafka_partition, msg_offset)
WHERE coalesce(purchases, 0) <> CASE WHEN verdict = 'valid' THEN 1 ELSE 0 END"""
