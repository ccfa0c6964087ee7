"""Vector operators against brute force, and the laws of the shard ring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import lattice, sharding, topk


def made_up_vectors() -> list[tuple]:
    draw = np.random.default_rng(4)
    x = draw.standard_normal((300, 16)).astype(np.float32)
    x[100:160] = x[:60] + draw.standard_normal((60, 16)) * 0.05
    x[160:200] = x[0]
    return [(i, v.tolist(), i % 2 if i < 100 else (i - 100) % 2) for i, v in enumerate(x)]


ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0] * 16, None),
       (905, [], 1)]


def test_links_equal_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int")
    found = {r.id: (r.links, r.component) for r in lattice.near_vectors(table).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    group = np.arange(len(x))
    for _ in range(20):
        group = np.where(near, group, len(x)).min(axis=1)
    assert near.sum() > len(x) + 100
    assert [found[i] for i in range(len(x))] == list(zip((near.sum(axis=1) - 1).tolist(), group.tolist()))
    assert [found[r[0]] for r in ODD] == [(0, r[0]) for r in ODD]


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).uniform(-2, 2, (500, 8))
    home = lattice.nearest_points(x)
    distance = ((x - home) ** 2).sum(axis=1)
    around = ((x[:, None] - home[:, None] - lattice.shortest_vectors()) ** 2).sum(axis=2)
    assert (distance[:, None] <= around + 1e-9).all()


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(9)
    x = draw.integers(-300, 300, (400, 12))
    x[50:80] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>")
    found = topk.top_k(rows, rows.where("id % 40 = 0"), 10).orderBy("query_id", "rank").collect()
    for q in range(0, 400, 40):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:10]
        assert [(r.id, r.score) for r in found if r.query_id == q] == [(i, scores[i]) for i in order]
    assert topk.top_k(rows.limit(0), rows.limit(0)).count() == 0
    assert topk.top_k(rows.where("id < 3"), rows.where("id = 0")).count() == 2


def test_top_k_over_many_blocks_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 32)
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-50, 50, 5 if i % 3 else 8).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (8, rows[10][1]), (None, [1] * 5), (500, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("rank", F.lit("not ours"))
    found = topk.top_k(table, table.where("id is null or id < 20 or id = 500"), 4).orderBy("query_id", "rank").collect()
    known = [(i, v) for i, v in rows if i is not None and v is not None]
    asked = {i: v for i, v in known if i < 20 and i != 8}
    for q, vector in asked.items():
        best = sorted((-int(np.dot(v, vector)), i) for i, v in known if i != q and len(v) == len(vector))[:4]
        assert [(-r.score, r.id) for r in found if r.query_id == q] == best
    assert {r.query_id for r in found} == set(range(20)) and len(found) == 80


def test_shards_are_even_and_mostly_stay(spark):
    rows = spark.range(20_000)
    before, after = (sharding.assign_shards(rows, "id", n).toPandas().set_index("id").sort_index() for n in (24, 25))
    slots = before.groupby("shard").slot
    assert len(before) == 20_000 and slots.count().max() - slots.count().min() <= 1
    assert (slots.max() + 1 == slots.count()).all() and (slots.nunique() == slots.count()).all()
    assert (before.shard != after.shard).mean() < 0.25
