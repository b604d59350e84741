"""Hot keys, hubs and large ids give the same results as ordinary ones."""

import random
import re

import pytest
from pyspark.sql import functions as F

from castlight.operators import graph


def test_cut_hubs_do_not_change_distances(spark):
    rng = random.Random(6)
    edges = [(1, i) for i in range(2, 60)] + [(rng.randint(2, 80), rng.randint(1, 90)) for _ in range(150)]
    df = spark.createDataFrame(edges, "src long, dst long")
    for run in (lambda block: graph.bfs_distances(df, 1, block=block),
                lambda block: graph.multi_source_separation(df, [1, 5, 70], 88, block=block)):
        assert sorted(run(7).collect()) == sorted(run(1_000_000).collect())


def test_cut_hubs_do_not_change_ranks(spark):
    rng = random.Random(7)
    edges = [(1, i) for i in range(2, 40)] + [(rng.randint(2, 50), rng.randint(1, 60)) for _ in range(150)]
    df = spark.createDataFrame(edges, "src long, dst long")
    ids = df.select("src").union(df.select("dst")).distinct().toDF("id")
    cut, whole = (dict(graph.pagerank(ids, df, tol=1e-3, block=block).collect())
                  for block in (7, 1_000_000))
    assert cut == pytest.approx(whole, rel=1e-9)


@pytest.mark.parametrize("block", [100, 1_000_000])
def test_followed_edges_stay_where_they_are(spark, block):
    links = spark.range(1000).select((F.col("id") % 7).alias("src"), F.col("id").alias("dst"),
                                     F.lit(0.5).alias("p"))
    steps = graph._Steps(links, block)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ahead = steps.ahead(spark.range(7))
        assert ahead.where("p = 0.5").count() == 1000
        plan = ahead._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scan = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line)
    sort = max(i for i, line in enumerate(plan[:scan]) if "Sort [" in line)
    assert not any("Exchange" in line for line in plan[sort:scan]), "\n".join(plan)
    steps.release()


def test_triangles_do_not_move_pairs_of_neighbours(spark):
    rng = random.Random(9)
    edges = {(rng.randint(1, 25), rng.randint(1, 25)) for _ in range(150)}
    df = spark.createDataFrame(sorted(edges), "src long, dst long")
    near = {i: {b for pair in edges for a, b in (pair, pair[::-1]) if a == i != b} for i in range(1, 27)}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = graph.triangles(spark.range(1, 27), df)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = {r["id"]: (r["neighbours"], r["triangles"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == {i: (len(n), sum(len(near[j] & n) for j in n) // 2) for i, n in near.items()}
    assert not re.search(r"hashpartitioning\(a#\d+L, b#\d+L", plan), plan
