"""Lookup tables and replay files read from disk: every record comes back or is rejected."""

import csv
import os

import pytest

from cardscreen.plans import cards, replay
from cardscreen.sinks.folders import read_latest_version
from cardscreen.sources import text as TX
from cardscreen.sources.csv_tables import read_csv_table
from cardscreen.sources.lookups import Lookups
from cardscreen.sources.tables import read_table
from tests.helpers import normalize


@pytest.mark.parametrize("header", [False, True])
def test_profiles_from_csv_equal_those_from_tables(spark, data_root, scratch, header):
    data, folder = os.path.join(data_root, "odd"), f"{scratch}/data"
    os.makedirs(folder)
    for name in Lookups._fields:
        table = read_table(spark, data, name)
        rows = [[None if v == "" else v for v in row] for row in table.collect()]
        spark.createDataFrame(rows, table.schema).write.parquet(f"{folder}/{name}.parquet")
        with open(f"{folder}/{name}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerows([table.columns] * header + rows)
    got = cards.profiles_from_csv(spark, folder, f"{scratch}/out", header)
    assert normalize(got.collect()) == normalize(cards.card_profiles(spark, folder).collect())
    assert read_latest_version(spark, f"{scratch}/out-rejects").count() == 0


def test_csv_text_comes_back_unchanged_and_bad_records_are_rejected(spark, scratch):
    # Made-up records: hard text first, then a missing field, one too many, and two ids that are no integers.
    hard = ["a,b", 'say "x"', "line\r\nbreak\rand\nmore", " 007 ", "\\", '"', "é\\"]
    with open(f"{scratch}/h.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerows([i, i, text] for i, text in enumerate(hard))
        file.write('90,1,""\n91,1,\n92,1\n93,1,a,b\n94,x,"a,b"\n,1,a\n')
    read = read_csv_table(spark, f"{scratch}/h.csv", "fraud_history")
    assert sorted(tuple(r) for r in read.accepted.where("id < 90").collect()) == [(i, i, t) for i, t in enumerate(hard)]
    assert normalize(read.accepted.where("id >= 90").collect()) == [(90, 1, None), (91, 1, None)]
    assert read.accepted.count() == len(hard) + 2
    assert normalize(read.rejects.select("value", "reason").collect()) == [
        (",1,a", "not_an_integer"),
        ("92,1", "field_count"),
        ("93,1,a,b", "field_count"),
        ('94,x,"a,b"', "not_an_integer"),
    ]


def test_lines_are_numbered_across_splits(spark, scratch):
    lines = [f"{i}" + "x" * (i % 50) + "\r" * (i % 7 == 0) for i in range(1, 3001)]
    os.makedirs(f"{scratch}/in")
    for name in ("a b+c%20.csv", "b.csv"):
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 2
        got = sorted(tuple(r) for r in TX.read_lines(spark, f"{scratch}/in").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(n, i, v) for n in ("a b+c%20.csv", "b.csv") for i, v in enumerate(lines, 1)]


def test_replay_load_test_accounts_for_every_line(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "replay_lines")
    TX.write_files(lines, f"{scratch}/in")
    back = TX.read_lines(spark, f"{scratch}/in")
    assert normalize(back.collect()) == normalize(lines.collect())
    got = {r.file_name: r for r in replay.replay_load_test(spark, f"{scratch}/in", "2026-11-15", f"{scratch}/out").collect()}
    scored = replay.score_replay_file(spark, small_dir, "2026-11-15").collect()
    for name, row in got.items():
        verdicts = [r.is_valid for r in scored if r.file_name == name]
        assert (row.valid, row.invalid) == (verdicts.count(True), verdicts.count(False))
        assert row.sent == len(verdicts)
        blank = lines.where(lines.file_name == name).where("line_no > 1 AND trim(value) = ''").count()
        assert row.blank == blank and row.lines == 1 + row.blank + row.rejected + row.sent
    assert read_latest_version(spark, f"{scratch}/out/rejects").count() == sum(r.rejected for r in got.values())


def test_inferred_scan_keeps_lines_of_another_shape(spark, scratch):
    # Made-up lines: one field more and one fewer than the header.
    os.makedirs(f"{scratch}/in/file_name=a.csv")
    with open(f"{scratch}/in/file_name=a.csv/part.txt", "w") as file:
        file.write("name|n\nx|1\ny|2|more\nz\n")
    got = TX.read_csv_infer(spark, f"{scratch}/in", "|")
    assert dict(got.dtypes)["n"] == "int"
    rows = {(r.name, r.n, r.raw_line, r.file_name) for r in got.collect()}
    assert rows == {("x", 1, None, "a.csv"), ("y", 2, "y|2|more", "a.csv"), ("z", None, "z", "a.csv")}


def test_replay_scan_returns_every_line_after_the_header(spark, small_dir):
    lines = read_table(spark, small_dir, "replay_lines").where("line_no > 1 AND trim(value) <> ''")
    got = replay.scan_csv_infer(spark, small_dir)
    whole = {r.raw_line for r in got.collect() if r.raw_line is not None}
    other_shape = {r.value.rstrip("\r") for r in lines.collect() if r.value.count(",") != 18}
    assert {w.rstrip("\r") for w in whole} == other_shape
