import pytest

from castlight.plans import people as P
from tests.oracle import duck


def test_load_people_checks_identifier(spark, sf001, scratch):
    assert P.load_people(spark, sf001, f"{scratch}/people").count() == duck(sf001).sql(
        "SELECT count(*) FROM people").fetchall()[0][0]
    repeated = spark.createDataFrame([(1, "a", 3, 4), (1, "b", 5, 6)],
                                     "person_id long, name string, age int, num_friends int")
    with pytest.raises(P.IdentifierError):
        P.check_identifier(repeated, "person_id")
    missing = spark.createDataFrame([(None, "a", 3, 4)],
                                    "person_id long, name string, age int, num_friends int")
    with pytest.raises(P.IdentifierError):
        P.check_identifier(missing, "person_id")


def test_global_rank_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F
    from castlight.operators.relational import global_rank
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    ranked.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    expected = sorted(((r["v"], r["id"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r["v"], r["id"]) for r in ranked] == expected
