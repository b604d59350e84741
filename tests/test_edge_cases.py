from castlight.operators import relational as O


def _people(spark, ages):
    # Made-up people for the test.
    return spark.createDataFrame([(i, f"p{i}", a, 1) for i, a in enumerate(ages)],
                                 "person_id long, name string, age int, num_friends int")


def test_age_bounds(spark):
    df = _people(spark, [12, 13, 19, 20, 21, None, -1])
    under = sorted(r["age"] for r in O.filter_below(df, "age", 21).collect())
    assert under == [-1, 12, 13, 19, 20]
    teens = O.sql_query(spark, "SELECT age FROM people WHERE age BETWEEN 13 AND 19", people=df)
    assert sorted(r["age"] for r in teens.collect()) == [13, 19]
    shifted = {r["person_id"]: r["age_plus_ten"]
               for r in O.shift_column(df, "age", 10, "age_plus_ten", keep=("person_id",)).collect()}
    assert shifted[5] is None and shifted[0] == 22


def test_lookup_names_unknown_and_ties(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    names = spark.createDataFrame([(1, "b"), (1, "a"), (2, "z")], "id long, name string")
    got = {r["id"]: r["name"] for r in O.lookup_names(ids, names, "id", "name").collect()}
    assert got == {1: "a", 2: "z", 3: None}


def test_arg_max_tie_goes_to_largest_key(spark):
    df = spark.createDataFrame([(1, 3), (4, 3), (2, 1)], "hero_id long, degree long")
    assert tuple(O.arg_max(df, "degree", "hero_id").first()) == (4, 3)
    least = O.arg_min_all(df, "degree").collect()
    assert [tuple(r) for r in least] == [(2, 1)]


def test_histogram_keeps_null_value(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,), (10.0,)], "rating double")
    got = {r["value"]: r["n"] for r in O.value_histogram(df, "rating").collect()}
    assert got == {4.0: 2, None: 1, 10.0: 1}
