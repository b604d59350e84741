import pytest
from pyspark.sql import types as T

from castlight.operators import graph as G
from castlight.plans import imports
from castlight.sources import text

PEOPLE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.IntegerType()),
                       T.StructField("num_friends", T.IntegerType())])


def _write(scratch, name, body, mode="w"):
    path = f"{scratch}/{name}"
    with open(path, mode) as fh:
        fh.write(body)
    return path


def test_delimited_fails_or_nulls_bad_numbers(spark, scratch):
    # Made-up rows for the test.
    path = _write(scratch, "people.csv", "0,Will,33,385\r\n1,Ada,x,3\r\n2,Bo,20,7,extra\r\n")
    with pytest.raises(Exception, match="bad or missing age"):
        text.scan_delimited(spark, path, PEOPLE).collect()
    rows = sorted(text.scan_delimited(spark, path, PEOPLE, permissive=True).collect())
    assert [tuple(r) for r in rows] == [(0, "Will", 33, 385), (1, "Ada", None, 3), (2, "Bo", 20, 7)]


def test_missing_field_fails(spark, scratch):
    path = _write(scratch, "short.csv", "0,Will,33\n")
    with pytest.raises(Exception, match="num_friends"):
        text.scan_delimited(spark, path, PEOPLE).collect()


def test_faulty_lines_fail_even_when_only_counted(spark, scratch):
    # Made-up rows for the test.
    short = _write(scratch, "short.csv", "0,Will,33\n")
    with pytest.raises(Exception, match="num_friends"):
        text.scan_delimited(spark, short, PEOPLE).count()
    quoted = _write(scratch, "quoted.csv", 'movieId,title,genres\n7,"A, B",Drama\n8,C\n')
    with pytest.raises(Exception):
        text.scan_quoted_csv(spark, quoted).count()


def test_empty_fields_are_null(spark, scratch):
    path = _write(scratch, "people.csv", '0, "Bo" ,,3\n')
    assert [tuple(r) for r in text.scan_delimited(spark, path, PEOPLE).collect()] == [
        (0, ' "Bo" ', None, 3)]


def test_joined_ratings_exports(spark, scratch):
    head = "userId,movieId,rating,timestamp\n"
    path = _write(scratch, "joined.csv", f"{head}1,10,4.0,60\n{head}2,11,,\n")
    rows = imports.ratings_csv(spark, path).orderBy("user_id").collect()
    assert [tuple(r)[:3] for r in rows] == [(1, 10, 4.0), (2, 11, None)]
    assert rows[0]["rated_at"].timestamp() == 60 and rows[1]["rated_at"] is None


def test_column_types_are_judged_by_all_rows(spark, scratch):
    path = _write(scratch, "odd.csv", 'a,b,c,d\n1,2,,"3"\n2,.5,,4\nx,1e3,,\n')
    rows = imports.discovered_types(spark, {"odd": path}).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("odd", 0, "a", "string", 3), ("odd", 1, "b", "double", 3),
                                        ("odd", 2, "c", "string", 0), ("odd", 3, "d", "integer", 2)]


def test_header_repeats_dropped(spark, scratch):
    path = _write(scratch, "ratings.csv",
                  "userId,movieId,rating\n1,10,4.0\nuserId,movieId,rating\n2,11,4\n")
    rows = [tuple(r) for r in text.scan_header_csv(spark, path).collect()]
    assert sorted(rows) == [("1", "10", "4.0"), ("2", "11", "4")]


def test_quoted_csv(spark, scratch):
    path = _write(scratch, "movies.csv",
                  'movieId,title,genres\n7,"Harbour, The ""Long"" Way",Drama\n8, Plain ,Comedy\n')
    rows = {r["movieId"]: r["title"] for r in text.scan_quoted_csv(spark, path).collect()}
    assert rows == {"7": "Harbour, The Long Way", "8": "Plain"}


def test_inferred_csv(spark, scratch):
    path = _write(scratch, "r.csv", "userId,movieId,rating\n1,10,4.0\n2,11,3.5\n")
    df = text.scan_inferred_csv(spark, path)
    assert dict(df.dtypes) == {"userId": "int", "movieId": "int", "rating": "double"}


def test_lines_feed_the_graph_and_name_parsers(spark, scratch):
    graph = _write(scratch, "graph.txt", "1 2 3\n1 3\n\n2  1\t4 \n9 x1\n")
    names = _write(scratch, "names.txt", "", "w")
    # A made-up name line with a lone Latin-1 byte, which is not valid UTF-8.
    with open(names, "wb") as fh:
        fh.write(b'1 "TWO WORDS"\n2 TWO WORDS\n3\n\n4 "CAF\xe9"\n')
    adj = {r["hero_id"]: r["neighbors"] for r in G.adjacency(text.scan_lines(spark, graph)).collect()}
    assert adj == {1: [2, 3, 3], 2: [1, 4]}
    parsed = {r["hero_id"]: r["name"]
              for r in G.parse_names(text.scan_lines(spark, names)).collect()}
    assert parsed == {1: "TWO WORDS", 2: "TWO", 4: "CAF�"}


def test_lines_are_split_once(spark, scratch):
    path = _write(scratch, "people.csv", "0,Will,33,385\n")
    plan = text.scan_delimited(spark, path, PEOPLE)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
