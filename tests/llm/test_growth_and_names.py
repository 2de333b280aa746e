"""How work grows with the corpus, and rows and column names that operators could stumble over."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardscreen.llm import licenses, mixing, repeats, secrets, simhash
from cardscreen.operators.components import connected_components


def prints(spark, n, seed=0):
    values = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, n)
    return spark.createDataFrame([(int(v),) for v in np.unique(values)], "bits long")


def test_copies_of_fingerprints_stay_level_as_the_corpus_doubles(spark):
    """With one count for all bits, twice the fingerprints would be compared with twice the tiles."""
    copies = [simhash.tile_pairs(prints(spark, n), tile_rows=16).count() / n for n in (5_000, 10_000, 20_000)]
    assert max(copies) <= 129  # cells of quarters within three bits
    assert copies[2] < 1.5 * copies[1] and copies[2] < 7 * 0.05 * 20_000 / 16


@pytest.mark.parametrize("tile_rows, n", [(4, 100), (64, 1500), (4096, 1500)])
def test_every_link_is_found_whatever_parts_are_counted(spark, tile_rows, n):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, n).astype(np.uint64)
    values = np.concatenate([values, [0, 2**64 - 1]]).astype(np.uint64)
    near = values.copy()
    for _ in range(4):  # up to four bits flipped, so some pairs are just too far apart
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    every = np.unique(np.concatenate([values, near]))
    group = np.arange(len(every))
    close = np.bitwise_count(every[:, None] ^ every[None, :]) <= 3
    while True:
        least = np.where(close, group[None, :], len(every)).min(axis=1)
        if (least == group).all():
            break
        group = least
    table = spark.createDataFrame([(v,) for v in every.view(np.int64).tolist()], "bits long")
    found = {r.u: r.component for r in connected_components(simhash.fingerprint_links(table, tile_rows=tile_rows)).collect()}
    names = [found.get(v, v) for v in every.view(np.int64).tolist()]
    assert len(set(zip(group.tolist(), names))) == len(set(group.tolist())) == len(set(names))


def test_a_passage_found_everywhere_sends_few_rows_to_its_key(spark):
    passage = "".join(map(chr, np.random.default_rng(1).integers(97, 122, 400)))
    docs = spark.createDataFrame([(i, f"{i:09}" + passage) for i in range(2000)], "id long, text string").coalesce(2)
    keys = repeats.anchor_keys(docs.select("id", F.col("text").cast("binary").alias("data")), 200)
    counted = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.sum("met").alias("met"))
    assert keys.count() >= 2000 and counted.agg(F.max("rows")).first()[0] <= 4
    assert counted.where("met < 2").count() < 20 * 2000  # what begins with the number occurs once
    cut = repeats.remove_repeats(docs.withColumnRenamed("id", "doc_id")).collect()
    assert {r.n_removed for r in cut} <= set(range(400, 410)) and len(cut) == 2000


def test_files_without_an_id_keep_and_pass_on_their_license(spark):
    files = [
        (None, "a/LICENSE", "Released under the MIT License."), (None, "a/b/x.py", "code"),
        (None, "a/own.py", "# Licensed under the Apache License, Version 2.0."), (5, "a/y.py", None), (None, None, None),
    ]
    got = licenses.file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.path: (r.license, r.stated_in) for r in got} == {
        "a/LICENSE": ("MIT", "file"), "a/b/x.py": ("MIT", "a"), "a/own.py": ("Apache-2.0", "file"), "a/y.py": ("MIT", "a"), None: (None, None),
    }


NAMES = ["_id", "_rules", "_secrets", "_source", "_place", "_plan", "_mix", "_time", "_size", "training_time", "id", "a.b"]


def test_columns_of_any_name_are_kept(spark):
    rows = [(i, "password = hunter2hunter2 and more", "web", *[f"{c}{i}" for c in NAMES]) for i in range(5)]  # made-up credentials
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns
    assert {(r["_id"], r["_secrets"], r["a.b"]) for r in masked.collect()} == {(f"_id{i}", f"_secrets{i}", f"a.b{i}") for i in range(5)}
    assert "hunter2" not in masked.first()["text"]
    named = docs.withColumnRenamed("_id", "x").withColumnRenamed("doc_id", "_id")
    assert secrets.find_secrets(named, id_col="_id").where(F.size("_secrets") == 1).count() == 5
    assert {r["_plan"] for r in mixing.mix_sources(docs).collect()} == {f"_plan{i}" for i in range(5)}
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns and {r["_time"][:5] for r in ordered.collect()} == {"_time"}
    copies = mixing.mixed_copies(docs)
    assert sorted(copies.columns) == sorted(docs.columns) and copies.schema["training_time"].dataType.typeName() == "double"
