"""Vector search against brute force."""

import numpy as np
import pandas as pd

from cardscreen.llm import vectors


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(900, 8)).astype(np.float32)
    data[100:400] = data[100]  # one vector that a third of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vectors.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    exact, hits = data.astype(float), 0
    for q, found in got.items():
        score = (exact * exact[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        hits += len({i for i, _ in found} & set(order))
        assert len(found) == 10 and np.allclose([s for _, s in found], score[[i for i, _ in found]])
    assert hits >= 9 * len(got)
    assert vectors.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_recall_holds_with_many_times_the_lists_of_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_ROWS", 10)  # 1,200 lists
    data = np.random.default_rng(1).normal(size=(12_000, 24))
    data /= np.linalg.norm(data, axis=1)[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(data)), "embedding": data.tolist()}))
    found = vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        hits += len(set(own["vec_id"]) & set(np.argsort(-(data @ data[q]))[1:21].tolist()))
    assert found["query_id"].nunique() == 120 and hits >= 0.9 * 120 * 20


def test_equal_scores_give_the_smallest_ids(spark):
    # all vectors but the query's own have the same first number and thus the same score
    rows = [(i, [1.0, 0.0, 0.0] if i == 0 else [0.5, float(np.cos(i)), float(np.sin(i))]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = vectors.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))
