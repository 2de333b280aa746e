"""Message and comma-line ingest: accepted values, rejects and their reasons."""

import json

from cardscreen.operators import ingest as I
from cardscreen.schemas import REPLAY_LINES, TRANSACTION_FIELDS, WIRE_KEYS
from tests.helpers import BASE, message_frame, wire


def _row(**changes):
    row = dict(BASE)
    row.update(changes)
    return row


def test_json_values_nulls_numbers_and_rejects(spark):
    # made-up messages: the base transaction and broken variants of it
    good = wire(BASE)
    obj = json.loads(good)
    with_null = dict(obj, email=None)
    with_numbers = dict(obj, cvv=123, card=5555555555554444)
    missing = {k: v for k, v in obj.items() if k != "shippingZip"}
    extra = dict(obj, somethingElse="x")
    unicode_name = dict(obj, nameOnCard="Émilon Ünal")
    values = [
        good,
        json.dumps(with_null),
        json.dumps(with_numbers),
        json.dumps(missing),
        json.dumps(extra),
        json.dumps(unicode_name, ensure_ascii=True),
        "ping",
        "[]",
        "null",
        "",
        None,
        good[:40],
        good,
    ]
    msgs = message_frame(spark, values)
    # the last row repeats the first record's coordinates: a redelivered copy
    msgs = msgs.unionByName(message_frame(spark, [good]))
    out = I.ingest_json(msgs)
    accepted = {r.msg_offset: r for r in out.accepted.collect()}
    rejects = {r.msg_offset: r.reason for r in out.rejects.collect()}
    assert set(accepted) == {0, 1, 2, 4, 5, 12}
    assert rejects == {3: "missing_key", 6: "malformed", 7: "malformed", 8: "malformed", 9: "malformed",
                       10: "malformed", 11: "malformed"}
    assert accepted[1].email == ""
    assert accepted[2].cvv == "123" and accepted[2].card == "5555555555554444"
    assert accepted[5].name_on_card == "Émilon Ünal"
    assert [accepted[0][f] for f in TRANSACTION_FIELDS] == [BASE[f] for f in TRANSACTION_FIELDS]
    assert out.accepted.count() + out.rejects.count() == len({*range(13)})


def test_legacy_messages_are_widened(spark):
    # a made-up older-format message, card and cvv sent as JSON numbers
    legacy = {"name": "A B", "card": 5555555555554444, "cvv": 123, "expiration": "06/21",
              "billingAddress": "1 A St NE", "billingCountry": "US", "billingState": "OR",
              "billingZip": "12345", "shippingAddress": "", "shippingCountry": "", "shippingState": "",
              "shippingZip": ""}
    msgs = message_frame(spark, [json.dumps(legacy)], topic="payments_v1")
    row = I.ingest_json_short(msgs).accepted.first()
    assert row.name_on_card == "A B" and row.card == "5555555555554444" and row.cvv == "123"
    assert row.phone == "" and row.email == "" and row.billing_city == ""
    mixed = I.ingest_mixed_topics(msgs.unionByName(message_frame(spark, [wire(BASE)]))).accepted
    assert mixed.count() == 2


def test_delimited_lines(spark):
    # made-up replay lines built from the made-up base transaction
    fields19 = ",".join(BASE[f] for f in TRANSACTION_FIELDS)
    fields12 = "A B,5555555555554444,123,06/21,1 A St NE,US,OR,12345,,,,"
    rows = [
        ("f.csv", 1, ",".join(WIRE_KEYS)),
        ("f.csv", 2, fields19),
        ("f.csv", 3, fields19 + "\r"),
        ("f.csv", 4, ""),
        ("f.csv", 5, "   "),
        ("f.csv", 6, fields12),
        # a name holding a comma adds a field
        ("f.csv", 7, "Ash, K," + fields19.split(",", 1)[1]),
        ("f.csv", 8, "\r"),
        ("g.csv", 1, "not a header but skipped"),
    ]
    out = I.ingest_delimited(spark.createDataFrame(rows, REPLAY_LINES))
    accepted = {r.line_no: r for r in out.accepted.collect()}
    assert set(accepted) == {2, 3, 6}
    assert accepted[3].shipping_zip == BASE["shipping_zip"]
    assert accepted[6].billing_address == "1 A St NE" and accepted[6].phone == ""
    assert {(r.line_no, r.reason) for r in out.rejects.collect()} == {(7, "field_count"), (8, "field_count")}


def test_lenient_json_is_rejected_as_malformed(spark):
    good = wire(BASE)
    values = [
        good.replace('"Jo Doe"', '"Jo\nDoe"', 1),  # raw line break inside a string
        good.replace('"123"', "NaN", 1),
        good.replace('"', "'"),
        good.replace('"123"', "0123", 1),
        good.replace('"123"', "123", 1),
    ]
    out = I.ingest_json(message_frame(spark, values))
    assert {r.msg_offset: r.reason for r in out.rejects.collect()} == {0: "malformed", 1: "malformed", 2: "malformed", 3: "malformed"}
    assert [r.cvv for r in out.accepted.collect()] == ["123"]


def test_text_around_the_object_is_rejected(spark):
    # made-up messages: a valid one with something more behind or before it
    good = wire(BASE)
    tails = [" trailing", good, "]", "] x", "," + good, ', "a": 1', "}", ',{"_end_of_message":"1"}] x']
    values = [good + t for t in tails] + ["x" + good, f"[{good}]", f" {good}\n "]
    for topic, ingest in (("payments", I.ingest_json), ("payments_v1", I.ingest_json_short)):
        out = ingest(message_frame(spark, values, topic=topic))
        reasons = {r.msg_offset: r.reason for r in out.rejects.collect()}
        assert {i: reasons.get(i) for i in range(len(values) - 1)} == dict.fromkeys(range(len(values) - 1), "malformed")
        assert reasons.get(len(values) - 1) in (None, "missing_key")


def test_numbers_keep_their_text(spark):
    # made-up messages: a CVV sent as a number, beside a name that looks like JSON with numbers
    name = 'A "b": 1.50, \\ c'
    numbers = ["1.10", "1e2", "-0", "0", "12345678901234567890123", "1.0E+5", "123", "-1.50"]
    good = wire(dict(BASE, name_on_card=name))
    bad = ["01.5", "1.", ".5", "+1.5", "1.5.2", "--1.5", "1.5x"]
    values = [good.replace('"123"', n, 1) for n in numbers + bad]
    out = I.ingest_json(message_frame(spark, values))
    accepted = {r.msg_offset: (r.cvv, r.name_on_card) for r in out.accepted.collect()}
    assert accepted == {i: (n, name) for i, n in enumerate(numbers)}
    assert {r.reason for r in out.rejects.collect()} == {"malformed"} and out.rejects.count() == len(bad)


def test_ingest_job_writes_accepted_and_rejects(spark, small_dir, scratch):
    from cardscreen.plans import transactions
    from cardscreen.sources.tables import read_table

    out = transactions.ingest_messages_job(spark, small_dir, ("payments", "payments_v1"), f"{scratch}/ingest")
    accepted, rejects = out.accepted.count(), out.rejects.count()
    records = read_table(spark, small_dir, "messages").select("topic", "kafka_partition", "msg_offset").distinct().count()
    assert accepted + rejects == records
    assert set(r.reason for r in out.rejects.select("reason").distinct().collect()) <= {"malformed", "missing_key"}
    assert out.rejects.where("value IS NULL").count() <= rejects


def test_replay_job_accounts_for_every_line(spark, small_dir, scratch):
    from cardscreen.plans import replay
    from cardscreen.sinks.folders import read_latest_version
    from cardscreen.sources.tables import read_table

    accepted = replay.ingest_delimited(spark, small_dir, f"{scratch}/replay")
    rejects = read_latest_version(spark, f"{scratch}/replay/rejects")
    assert rejects.columns == ["file_name", "line_no", "value", "reason"] and rejects.count() > 0
    lines = read_table(spark, small_dir, "replay_lines")
    skipped = lines.where("line_no = 1 OR trim(coalesce(value, '')) = ''").count()
    assert accepted.count() + rejects.count() + skipped == lines.count()


def test_text_files_split_into_fields(spark, small_dir, scratch):
    from cardscreen.sources import text as TX
    from cardscreen.sources.tables import Tables

    path = f"{scratch}/lines.txt"
    with open(path, "w") as handle:
        # made-up comma lines, one with trailing empty fields, one empty
        handle.write("a,b,c\nx,,\n\n")
    fields = TX.split_lines(TX.read_lines(spark, path)).collect()
    assert sorted(r.n_fields for r in fields) == [1, 3, 3]
    assert any(r.fields == ["x", "", ""] for r in fields)
    tables = Tables(spark, small_dir)
    assert tables.cards.columns == ["card_id", "card", "expiration", "cvv", "zip"]
    assert tables["messages"].count() > 0
