"""Round trips of the encoders and sinks, with odd field values."""

import csv
import io
import json

from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.schemas import TRANSACTION_FIELDS
from cardscreen.sinks import encoders as E
from cardscreen.sinks import files as FS
from tests.helpers import AS_OF, txn, txn_frame

ODD = [
    txn(),
    txn(name_on_card='Doe, "J"', billing_address=" 1 A St NE ", email=""),
    txn(billing_address2="line\nbreak", billing_city="carriage\rreturn", shipping_state="tab\there"),
    txn(name_on_card="Ünal Çelik", card="5555-5555-5555-4444", phone=""),
]


def test_delimited_export_parses_back(spark):
    exported = E.export_delimited(txn_frame(spark, ODD), keep=["msg_offset"])
    lines = [r.line for r in exported.orderBy("msg_offset").collect()]
    for row, line in zip(ODD, lines):
        parsed = next(csv.reader(io.StringIO(line, newline=""), quotechar='"'))
        assert parsed == [row[f] for f in TRANSACTION_FIELDS]


def test_json_publish_then_ingest_is_lossless(spark):
    published = E.publish_json(txn_frame(spark, ODD), keep=["topic", "kafka_partition", "msg_offset"])
    for r in published.collect():
        assert all(isinstance(v, str) for v in json.loads(r.value).values())
        assert len(json.loads(r.value)) == len(TRANSACTION_FIELDS)
    back = I.ingest_json(published).accepted.orderBy("msg_offset").collect()
    assert [[r[f] for f in TRANSACTION_FIELDS] for r in back] == [[row[f] for f in TRANSACTION_FIELDS] for row in ODD]


def test_scored_csv_round_trip_and_append(spark, scratch):
    scored = S.score_transactions(txn_frame(spark, ODD), AS_OF)
    path = f"{scratch}/scored"
    FS.write_scored_csv(scored, path)
    first = FS.read_scored_csv(spark, path).collect()
    expected = sorted(
        tuple(r[f] for f in (*TRANSACTION_FIELDS, "score", "is_valid")) for r in scored.collect()
    )
    assert sorted(tuple(r) for r in first) == expected
    FS.write_scored_csv(scored, path)
    assert FS.read_scored_csv(spark, path).count() == 2 * len(ODD)


def test_topic_rows_and_redaction(spark):
    scored = S.score_transactions(txn_frame(spark, [txn(card="5555-5555-5555-4444", cvv="123")]), AS_OF)
    value = E.topic_rows(scored.select(*TRANSACTION_FIELDS, "score", "is_valid")).first().value
    assert value.startswith("[Jo Doe,5555-5555-5555-4444,123,") and value.endswith(",0,false]")
    red = E.redact(scored).first()
    assert red.card == "4444" and red.cvv == ""
    short = E.redact(txn_frame(spark, [txn(card="a1b2"), txn(card=None)])).orderBy("msg_offset").collect()
    assert [r.card for r in short] == ["12", ""]


def test_replayed_batches_and_versions_never_delete(spark, scratch):
    import os

    from cardscreen.sinks import batches, folders

    one = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    two = spark.createDataFrame([(3, "c")], "k INT, v STRING")
    assert batches.write_batch(one, f"{scratch}/out", 0)
    assert not batches.write_batch(one, f"{scratch}/out", 0)  # the same batch replayed
    batches.write_batch(two, f"{scratch}/out", 1)
    got = sorted(tuple(r) for r in batches.read_batches(spark, f"{scratch}/out").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    tags = batches.read_batches(spark, f"{scratch}/out", keep_batch_id=True).select("k", "batch_id")
    assert sorted(map(tuple, tags.collect())) == [(1, 0), (2, 0), (3, 1)]
    before = os.listdir(f"{scratch}/out")

    first = folders.write_version(one, f"{scratch}/table")
    folders.write_version(two, f"{scratch}/table")
    assert [tuple(r) for r in folders.read_latest_version(spark, f"{scratch}/table").collect()] == [(3, "c")]
    assert spark.read.parquet(first).count() == 2
    assert os.listdir(f"{scratch}/out") == before


def test_materialized_profiles_are_versions_of_one_table(spark, small_dir, scratch):
    import os

    from cardscreen.plans import cards
    from cardscreen.sinks import folders

    first = cards.materialize_card_profiles(spark, small_dir, output=f"{scratch}/profiles")
    second = cards.materialize_card_profiles(spark, small_dir, output=f"{scratch}/profiles")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert len([d for d in os.listdir(f"{scratch}/profiles") if d.startswith("version=")]) == 2
    latest = folders.read_latest_version(spark, f"{scratch}/profiles")
    assert latest.count() == cards.card_profiles(spark, small_dir).count()
    assert latest.columns == first.columns


def test_command_line_runner_writes_a_job_result(spark, small_dir, scratch):
    import pytest

    from cardscreen.__main__ import find_job, run_job
    from cardscreen.plans import transactions

    out = run_job(spark, "score_transactions", small_dir, f"{scratch}/verdicts", as_of="2026-11-01")
    written = spark.read.parquet(out)
    assert written.count() == transactions.score_transactions(spark, small_dir, "2026-11-01").count()
    assert find_job("stream_score").__name__ == "stream_score"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(Exception):
        run_job(spark, "score_transactions", small_dir, out)  # never overwrites


def test_unfinished_writes_are_not_read(spark, scratch):
    import os

    import pytest

    from cardscreen.sinks import batches, folders

    whole = spark.range(100)
    batches.write_batch(whole, f"{scratch}/out", 0)
    # what a job leaves that dies while its files are moved into place, or before it lists them
    spark.range(5).write.parquet(f"{scratch}/out/part=p0")
    os.makedirs(f"{scratch}/out/_lists/000/000/001")
    assert batches.read_batches(spark, f"{scratch}/out").count() == 100
    assert batches.read_batches(spark, f"{scratch}/none", empty=whole.schema).count() == 0
    assert batches.write_batch(whole, f"{scratch}/out", 1)
    assert batches.read_batches(spark, f"{scratch}/out").count() == 200
    folders.write_version(whole, f"{scratch}/table")
    spark.range(5).write.parquet(f"{scratch}/table/version=v99999999999999999999-a")
    assert folders.read_latest_version(spark, f"{scratch}/table").count() == 100
    with pytest.raises(FileNotFoundError):
        folders.read_latest_version(spark, f"{scratch}/none")


def test_many_small_batches_are_read_from_few_folders(spark, scratch, monkeypatch):
    from cardscreen.operators import reports
    from cardscreen.sinks import batches

    monkeypatch.setattr(batches, "TOGETHER", 3)
    for i in range(40):  # the counts of each batch, with nothing in every fifth
        counts = spark.createDataFrame([("a", 1), ("b", i)] if i % 5 else [], "word STRING, n LONG").coalesce(1)
        batches.write_batch(counts, f"{scratch}/counts", i, combine=lambda rows: reports.add_up(rows, ["word"]))
        batches.write_batch(counts, f"{scratch}/rows", i, partition_by=["word"])
    for folder in ("counts", "rows"):
        read = batches.read_batches(spark, f"{scratch}/{folder}")
        folders = {name.split("part=")[1].split("/")[0] for name in read.inputFiles()}
        assert len(folders) <= 3 * 4  # two or three of each level, not 40
        totals = reports.add_up(read, ["word"]).collect()
        assert {r.word: r.n for r in totals} == {"a": 32, "b": sum(i for i in range(40) if i % 5)}
    assert batches.read_batches(spark, f"{scratch}/rows").count() == 64
    assert batches.read_batches(spark, f"{scratch}/counts").count() < 30


def test_line_breaks_in_fields_stay_in_one_record(spark, scratch):
    from cardscreen.schemas import TRANSACTION_FIELDS
    from cardscreen.sinks import encoders, files
    from tests.helpers import txn, txn_frame

    for i, broken in enumerate(["a\rb", "a\nb", "a\r\nb"]):  # made-up names, first in their file
        rows = txn_frame(spark, [txn(name_on_card=broken), txn()]).coalesce(1)
        scored = rows.selectExpr(*TRANSACTION_FIELDS, "95 AS score", "true AS is_valid")
        files.write_scored_csv(scored, f"{scratch}/csv{i}")
        got = {r.name_on_card for r in files.read_scored_csv(spark, f"{scratch}/csv{i}").collect()}
        assert got == {broken, "Jo Doe"}
        files.write_records(encoders.topic_rows(scored), f"{scratch}/topic{i}")
        assert spark.read.parquet(f"{scratch}/topic{i}").count() == 2


def test_slices_are_those_of_the_sorted_records(spark, monkeypatch):
    import random

    from cardscreen.operators import explore

    monkeypatch.setattr(explore, "BLOCK", 8)
    chance = random.Random(3)
    rows = [(t, p, o, f"{t}{p}{o}") for t in "ab" for p in range(3) for o in chance.sample(range(100), 20)]
    df = spark.createDataFrame(rows + rows[:30], "t STRING, p INT, o LONG, v STRING")  # some with copies
    for i, n in [(0, 1), (7, 5), (18, 45), (119, 4), (120, 1), (5, 0)]:
        got = sorted(map(tuple, explore.slice_rows(df, ["t", "p", "o"], i, n).collect()))
        assert got == sorted(rows)[i : i + n]


def test_share_of_top_cards_is_compared_exactly(spark):
    from cardscreen.operators.reports import top_cards
    from tests.helpers import txn, txn_frame

    cards = ["5555555555554444"] * 7 + [f"4000{i:012d}" for i in range(93)]
    assert top_cards(txn_frame(spark, [txn(card=c) for c in cards]), 0.07).count() == 1


def test_console_prints_the_first_verdicts_without_card_numbers(spark, small_dir, capfd):
    from cardscreen.plans import outputs

    shown = outputs.sink_console(spark, small_dir, n=3).collect()
    every = outputs.redact_scored(spark, small_dir).orderBy(*outputs.KEY).take(3)
    assert [tuple(r)[:4] for r in shown] == [tuple(r)[:4] for r in every]
    assert all(len(r.card) <= 4 for r in shown)
    assert "fail_reason" in capfd.readouterr().out
