"""Jobs over the hero co-appearance graph and hero names.

The graph arrives as text lines: a hero id, then the ids of heroes that appear
with it. One hero may span several lines. Names arrive as raw bytes, a hero id
and a (usually quoted) name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlight.functions.format import most_connected_line, separation_line
from castlight.operators import graph as G
from castlight.operators.reach import exact_reach
from castlight.operators.relational import arg_max, arg_min_all
from castlight.session import output_dir
from castlight.sources import tables
from castlight.sources.store import write_attempt

DEFAULT_SOURCE = 5306
DEFAULT_TARGET = 173
DEFAULT_SOURCES = list(range(1, 49))


def _key(tables_dir: str) -> str:
    return os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir


def _lines(spark, tables_dir):
    return tables.graph_lines(spark, tables_dir)


def _edges(spark, tables_dir):
    return G.edges(_lines(spark, tables_dir))


def _names(spark, tables_dir):
    return G.parse_names(tables.name_lines(spark, tables_dir))


# DuckDB text of the line rules: white-space tokens, all base-10 integers.
_VALID_LINES_SQL = r"""
SELECT line_no, CAST(toks[1] AS BIGINT) AS hero_id,
       list_transform(toks[2:], lambda t: CAST(t AS BIGINT)) AS tail
FROM (SELECT line_no, regexp_extract_all(line, '\S+') AS toks FROM graph_lines)
WHERE len(toks) > 0
  AND len(list_filter(toks, lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+')
                               OR TRY_CAST(t AS BIGINT) IS NULL)) = 0"""

_EDGES_SQL = f"SELECT hero_id AS src, unnest(tail) AS dst FROM ({_VALID_LINES_SQL})"

_DEGREES_SQL = (f"SELECT hero_id, CAST(sum(len(tail)) AS BIGINT) AS degree "
                f"FROM ({_VALID_LINES_SQL}) GROUP BY hero_id")

# Names: repair invalid UTF-8 (each stray high byte of a line that does not
# decode becomes U+FFFD), split outside quotes, delete quotes, trim.
_NAMES_SQL = r"""
SELECT line_no, CAST(toks[1] AS BIGINT) AS hero_id, toks[2] AS name FROM (
  SELECT line_no, list_transform(
           regexp_extract_all(txt, '(?:[^\s"]+|"[^"]*"|"[^"]*$)+'),
           lambda t: regexp_replace(replace(t, '"', ''), '^\s+|\s+$', '', 'g')) AS toks
  FROM (SELECT line_no,
               coalesce(TRY(decode(line)),
                        replace(regexp_replace(CAST(line AS VARCHAR), '\\x[89A-F][0-9A-F]',
                                               '�', 'g'), '\x22', '"'))
               AS txt
        FROM name_lines))
WHERE len(toks) >= 2 AND regexp_full_match(toks[1], '[+-]?[0-9]+')
  AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL"""

_ONE_NAME_SQL = f"SELECT hero_id, min(name) AS name FROM ({_NAMES_SQL}) GROUP BY hero_id"

_VERTICES_SQL = (f"SELECT src AS id FROM ({_EDGES_SQL}) UNION SELECT dst FROM ({_EDGES_SQL}) "
                 f"UNION SELECT hero_id FROM ({_VALID_LINES_SQL})")


# --- parsing ----------------------------------------------------------------

PARSE_HERO_GRAPH_SQL = f"""
SELECT hero_id, flatten(list(tail ORDER BY line_no)) AS neighbors
FROM ({_VALID_LINES_SQL}) GROUP BY hero_id"""


def parse_hero_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per hero with its neighbour list; invalid lines are stored aside
    (``invalid`` under ``out_dir``, with their line_no)."""
    out_dir = out_dir or output_dir(spark, "parse_hero_graph", _key(tables_dir))
    lines = _lines(spark, tables_dir)
    write_attempt(f"{out_dir}/invalid", G.invalid_lines(lines))
    return G.adjacency(lines)


HERO_EDGES_SQL = _EDGES_SQL


def hero_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges, one per later id of each valid line."""
    return _edges(spark, tables_dir)


PARSE_HERO_NAMES_SQL = _NAMES_SQL


def parse_hero_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_no, hero_id, name`` for each line with an id and a name."""
    return _names(spark, tables_dir)


HERO_NAME_LOOKUP_SQL = f"""
SELECT v.id AS hero_id, n.name FROM ({_VERTICES_SQL}) v
LEFT JOIN ({_ONE_NAME_SQL}) n ON n.hero_id = v.id"""


def hero_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hero of the graph with its smallest name (null if unnamed)."""
    v = G.vertices(_lines(spark, tables_dir)).select(F.col("id").alias("hero_id"))
    return v.join(G.one_name(_names(spark, tables_dir)), "hero_id", "left")


HERO_NAME_CONFLICTS_SQL = f"""
SELECT hero_id, list_sort(list(DISTINCT name)) AS names FROM ({_NAMES_SQL})
GROUP BY hero_id HAVING count(DISTINCT name) >= 2"""


def hero_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hero ids with two or more distinct names, the names in code-point order."""
    names = _names(spark, tables_dir).select("hero_id", "name").distinct()
    return (names.groupBy("hero_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
                 .where(F.size("names") >= 2))


# --- degrees ------------------------------------------------------------------

HERO_DEGREES_SQL = _DEGREES_SQL


def hero_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every hero that starts a valid line."""
    return G.degrees(_lines(spark, tables_dir))


HERO_DEGREE_HISTOGRAM_SQL = (f"SELECT degree, count(*) AS heroes FROM ({_DEGREES_SQL}) "
                             f"GROUP BY degree")


def hero_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heroes per out-degree value."""
    return hero_degrees(spark, tables_dir).groupBy("degree").agg(
        F.count(F.lit(1)).alias("heroes"))


MOST_CONNECTED_HERO_SQL = f"""
SELECT d.hero_id, n.name, d.degree
FROM (SELECT * FROM ({_DEGREES_SQL}) ORDER BY degree DESC, hero_id DESC LIMIT 1) d
LEFT JOIN ({_ONE_NAME_SQL}) n USING (hero_id)"""


def most_connected_hero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hero with the highest degree (ties to the largest id) and its name."""
    best = arg_max(hero_degrees(spark, tables_dir), "degree", "hero_id")
    names = G.one_name(_names(spark, tables_dir).join(best.select("hero_id"), "hero_id",
                                                      "left_semi"))
    return best.join(names, "hero_id", "left").select("hero_id", "name", "degree")


MOST_CONNECTED_REPORT_SQL = f"""
SELECT coalesce(name, 'null') || ' is the most popular superhero with ' || degree
       || ' co-appearances.' AS line
FROM ({MOST_CONNECTED_HERO_SQL})"""


def most_connected_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence naming the best-connected hero."""
    return most_connected_hero(spark, tables_dir).select(
        most_connected_line("name", "degree").alias("line"))


LEAST_CONNECTED_HEROES_SQL = f"""
SELECT d.hero_id, n.name, d.degree FROM ({_DEGREES_SQL}) d
LEFT JOIN ({_ONE_NAME_SQL}) n USING (hero_id)
WHERE d.degree = (SELECT min(degree) FROM ({_DEGREES_SQL}))"""


def least_connected_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hero of the least degree, with its name."""
    least = arg_min_all(hero_degrees(spark, tables_dir), "degree")
    return least.join(G.one_name(_names(spark, tables_dir)), "hero_id", "left").select(
        "hero_id", "name", "degree")


# --- traversal ------------------------------------------------------------------

def hero_distances_sql(source: int = DEFAULT_SOURCE, max_depth: int = 10) -> str:
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
walk(id, d) AS (SELECT CAST({int(source)} AS BIGINT), 0
                UNION SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id
                WHERE walk.d < {int(max_depth)})
SELECT id AS hero_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY id"""


HERO_DISTANCES_SQL = hero_distances_sql()


def hero_distances(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                   max_depth: int = 10) -> DataFrame:
    """Least directed hop count from ``source`` to each hero within ``max_depth``."""
    d = G.bfs_distances(_edges(spark, tables_dir), source, max_depth)
    return d.select(F.col("id").alias("hero_id"), F.col("distance").cast("int"))


HERO_REACH_WITHIN_HOPS_SQL = f"""
SELECT distance, count(*) AS heroes,
       CAST(sum(count(*)) OVER (ORDER BY distance) AS BIGINT) AS cumulative
FROM ({HERO_DISTANCES_SQL}) GROUP BY distance"""


def hero_reach_within_hops(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                           max_depth: int = 10) -> DataFrame:
    """Heroes at each least distance from ``source`` and the running total."""
    per = hero_distances(spark, tables_dir, source, max_depth).groupBy("distance").agg(
        F.count(F.lit(1)).alias("heroes"))
    # At most max_depth + 1 rows, so an unpartitioned window is fine here.
    running = Window.orderBy("distance").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative", F.sum("heroes").over(running).cast("bigint"))


def separation_sql(sources: list[int], target: int, max_depth: int = 10) -> str:
    values = ", ".join(f"({int(s)})" for s in sources)
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
all_e AS ({_EDGES_SQL}),
s(source_id) AS (VALUES {values}),
walk(source_id, id, d) AS (
  SELECT CAST(source_id AS BIGINT), CAST(source_id AS BIGINT), 0 FROM s
  UNION SELECT walk.source_id, e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id
  WHERE walk.d < {int(max_depth) - 1}),
dist AS (SELECT source_id, id, min(d) AS d FROM walk GROUP BY ALL),
hit AS (SELECT source_id, min(d) + 1 AS degrees FROM dist JOIN all_e ON all_e.src = dist.id
        WHERE all_e.dst = {int(target)} GROUP BY source_id),
arr AS (SELECT hit.source_id, count(*) AS arrivals FROM hit
        JOIN dist ON dist.source_id = hit.source_id AND dist.d = hit.degrees - 1
        JOIN all_e ON all_e.src = dist.id AND all_e.dst = {int(target)} GROUP BY hit.source_id)
SELECT CAST(s.source_id AS BIGINT) AS source_id, CAST(hit.degrees AS INTEGER) AS degrees,
       CAST(coalesce(arr.arrivals, 0) AS BIGINT) AS arrivals
FROM s LEFT JOIN hit USING (source_id) LEFT JOIN arr USING (source_id)"""


MULTI_SOURCE_SEPARATION_SQL = separation_sql(DEFAULT_SOURCES, DEFAULT_TARGET)


def multi_source_separation(spark: SparkSession, tables_dir: str, sources=None,
                            target: int = DEFAULT_TARGET, max_depth: int = 10) -> DataFrame:
    """Degrees of separation from each of several sources to one target, in one traversal."""
    sources = DEFAULT_SOURCES if sources is None else list(sources)
    return G.multi_source_separation(_edges(spark, tables_dir), sources, target, max_depth)


DEGREES_OF_SEPARATION_SQL = f"""
SELECT sep.source_id, sn.name AS source_name, CAST({DEFAULT_TARGET} AS BIGINT) AS target_id,
       tn.name AS target_name, sep.degrees, sep.arrivals
FROM ({separation_sql([DEFAULT_SOURCE], DEFAULT_TARGET)}) sep
LEFT JOIN ({_ONE_NAME_SQL}) sn ON sn.hero_id = sep.source_id
LEFT JOIN ({_ONE_NAME_SQL}) tn ON tn.hero_id = {DEFAULT_TARGET}"""


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                          target: int = DEFAULT_TARGET, max_depth: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` (at most ``max_depth``) with both names."""
    sep = G.multi_source_separation(_edges(spark, tables_dir), [source], target, max_depth)
    names = G.one_name(_names(spark, tables_dir).where(
        F.col("hero_id").isin(int(source), int(target))))
    src_name = names.select(F.col("hero_id").alias("source_id"), F.col("name").alias("source_name"))
    tgt_name = names.select(F.col("hero_id").alias("target_id"), F.col("name").alias("target_name"))
    return (sep.withColumn("target_id", F.lit(int(target)).cast("bigint"))
               .join(src_name, "source_id", "left").join(tgt_name, "target_id", "left")
               .select("source_id", "source_name", "target_id", "target_name",
                       "degrees", "arrivals"))


SEPARATION_REPORT_SQL = f"""
SELECT 'There are ' || coalesce(degrees, 2147483647) || ' degrees of separation between '
       || coalesce(source_name, 'null') || ' and ' || coalesce(target_name, 'null') AS line
FROM ({DEGREES_OF_SEPARATION_SQL})"""


def separation_report(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                      target: int = DEFAULT_TARGET, max_depth: int = 10) -> DataFrame:
    """One sentence stating the degrees of separation between two heroes."""
    return degrees_of_separation(spark, tables_dir, source, target, max_depth).select(
        separation_line("degrees", "source_name", "target_name").alias("line"))


SEPARATION_PATH_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
near(id, d) AS (SELECT CAST({DEFAULT_TARGET} AS BIGINT), 0
                UNION SELECT e.src, near.d + 1 FROM near JOIN e ON e.dst = near.id WHERE near.d < 9),
dist AS (SELECT id, min(d) AS d FROM near GROUP BY id),
best AS (SELECT min(dist.d) AS d FROM e JOIN dist ON dist.id = e.dst WHERE e.src = {DEFAULT_SOURCE}),
walk(path, d) AS (
  SELECT [CAST({DEFAULT_SOURCE} AS BIGINT)], d + 1 FROM best WHERE d IS NOT NULL
  UNION ALL SELECT list_append(walk.path, dist.id), walk.d - 1
  FROM walk JOIN e ON e.src = walk.path[-1] JOIN dist ON dist.id = e.dst AND dist.d = walk.d - 1),
chosen AS (SELECT min(path) AS path FROM walk WHERE d = 0)
SELECT CAST(step - 1 AS INTEGER) AS step, path[step] AS hero_id, n.name
FROM (SELECT path, unnest(range(1, len(path) + 1)) AS step FROM chosen)
LEFT JOIN ({_ONE_NAME_SQL}) n ON n.hero_id = path[step]"""


def separation_path(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE,
                    target: int = DEFAULT_TARGET, max_depth: int = 10) -> DataFrame:
    """The heroes along a shortest walk from ``source`` to ``target``, with their names."""
    path = G.shortest_path(_edges(spark, tables_dir), source, target, max_depth)
    names = _names(spark, tables_dir).join(
        path.select(F.col("id").alias("hero_id")), "hero_id", "left_semi")
    return (path.withColumnRenamed("id", "hero_id").join(G.one_name(names), "hero_id", "left")
            .select("step", "hero_id", "name"))


# --- whole-graph structure --------------------------------------------------------

HERO_TRIANGLES_SQL = f"""
WITH p AS (SELECT src AS u, dst AS v FROM ({_EDGES_SQL}) WHERE src <> dst
           UNION SELECT dst, src FROM ({_EDGES_SQL}) WHERE src <> dst),
n AS (SELECT u, count(*) AS neighbours FROM p GROUP BY u),
t AS (SELECT a.u, count(*) AS triangles FROM p a JOIN p b ON b.u = a.u AND a.v < b.v
      JOIN p c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT x.id AS hero_id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours >= 2
            THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM ({_VERTICES_SQL}) x LEFT JOIN n ON n.u = x.id LEFT JOIN t ON t.u = x.id"""


def hero_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles around each hero, and the share of its neighbours' pairs that are linked."""
    lines = _lines(spark, tables_dir)
    n = F.col("neighbours")
    return G.triangles(G.vertices(lines), G.edges(lines)).select(
        F.col("id").alias("hero_id"), "neighbours", "triangles",
        F.when(n >= 2, F.col("triangles") / (n * (n - 1) / 2)).alias("clustering"))


HERO_REACH_EXACT_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL})),
walk(hero_id, id, d) AS (
  SELECT hero_id, hero_id, 0 FROM ({_DEGREES_SQL})
  UNION SELECT walk.hero_id, e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.d < 3)
SELECT hero_id, count(DISTINCT id) AS reach FROM walk GROUP BY hero_id"""


def hero_reach_exact(spark: SparkSession, tables_dir: str, hops: int = 3) -> DataFrame:
    """Exact number of heroes within ``hops`` edges of each line-starting hero."""
    lines = _lines(spark, tables_dir)
    reach = exact_reach(G.vertices(lines), G.edges(lines), hops)
    starters = G.degrees(lines).select(F.col("hero_id").alias("id"))
    return reach.join(starters, "id", "left_semi").select(F.col("id").alias("hero_id"), "reach")


MUTUAL_HERO_LINKS_SQL = f"""
WITH c AS (SELECT src, dst, count(*) AS n FROM ({_EDGES_SQL}) WHERE src <> dst GROUP BY ALL)
SELECT f.src AS a, f.dst AS b, f.n AS ab, r.n AS ba
FROM c f JOIN c r ON r.src = f.dst AND r.dst = f.src WHERE f.src < f.dst"""


def mutual_hero_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of heroes that list each other, with edge counts each way."""
    return G.mutual_links(_edges(spark, tables_dir))


HERO_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS (SELECT src AS u, dst AS v FROM ({_EDGES_SQL})
                     UNION SELECT dst, src FROM ({_EDGES_SQL})),
reach(id, c) AS (SELECT id, id FROM ({_VERTICES_SQL})
                 UNION SELECT p.v, reach.c FROM reach JOIN p ON p.u = reach.id),
comp AS (SELECT id, min(c) AS component FROM reach GROUP BY id)
SELECT id AS hero_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


def hero_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hero's undirected component (its smallest id) and the component's size."""
    lines = _lines(spark, tables_dir)
    comp = G.connected_components(G.vertices(lines), G.edges(lines))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("hero_id"), "component", "size")


def hero_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary PageRank of each hero, repeated links as weights."""
    lines = _lines(spark, tables_dir)
    ranks = G.pagerank(G.vertices(lines), G.edges(lines), damping=damping)
    return ranks.select(F.col("id").alias("hero_id"), "rank")


def approx_hero_reach(spark: SparkSession, tables_dir: str, hops: int = 3) -> DataFrame:
    """Estimated heroes reachable within ``hops`` edges from each line-starting hero."""
    lines = _lines(spark, tables_dir)
    reach = G.reach_sketches(G.vertices(lines), G.edges(lines), hops)
    starters = G.degrees(lines).select(F.col("hero_id").alias("id"))
    return reach.join(starters, "id", "left_semi").select(F.col("id").alias("hero_id"), "reach")
