import collections

import pytest

from castlight.plans import heroes as H
from tests.oracle import assert_same, duck

CASES = [
    (H.parse_hero_graph, H.PARSE_HERO_GRAPH_SQL),
    (H.hero_edges, H.HERO_EDGES_SQL),
    (H.parse_hero_names, H.PARSE_HERO_NAMES_SQL),
    (H.hero_name_lookup, H.HERO_NAME_LOOKUP_SQL),
    (H.hero_name_conflicts, H.HERO_NAME_CONFLICTS_SQL),
    (H.hero_degrees, H.HERO_DEGREES_SQL),
    (H.hero_degree_histogram, H.HERO_DEGREE_HISTOGRAM_SQL),
    (H.most_connected_hero, H.MOST_CONNECTED_HERO_SQL),
    (H.most_connected_report, H.MOST_CONNECTED_REPORT_SQL),
    (H.least_connected_heroes, H.LEAST_CONNECTED_HEROES_SQL),
    (H.hero_distances, H.HERO_DISTANCES_SQL),
    (H.hero_reach_within_hops, H.HERO_REACH_WITHIN_HOPS_SQL),
    (H.multi_source_separation, H.MULTI_SOURCE_SEPARATION_SQL),
    (H.degrees_of_separation, H.DEGREES_OF_SEPARATION_SQL),
    (H.separation_report, H.SEPARATION_REPORT_SQL),
    (H.mutual_hero_links, H.MUTUAL_HERO_LINKS_SQL),
    (H.hero_connected_components, H.HERO_CONNECTED_COMPONENTS_SQL),
    (H.separation_path, H.SEPARATION_PATH_SQL),
    (H.hero_triangles, H.HERO_TRIANGLES_SQL),
    (H.hero_reach_exact, H.HERO_REACH_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def _graph(spark, scratch, text_lines):
    import pandas as pd
    path = f"{scratch}/graph_lines.parquet"
    spark.createDataFrame(pd.DataFrame({"line_no": range(1, len(text_lines) + 1),
                                        "line": text_lines})).write.parquet(path)
    spark.createDataFrame([], "line_no long, line binary").write.parquet(
        f"{scratch}/name_lines.parquet")
    return scratch


SMALL = ["1 2 3", "1 3", "2 1 4", "3 1 4", "4 2 3 5", "6", "7 7"]


@pytest.mark.parametrize("source,target,degrees,arrivals", [
    (1, 3, 1, 2), (1, 4, 2, 2), (1, 5, 3, 1), (5, 1, None, 0), (1, 1, 2, 2), (7, 7, 1, 1)])
def test_separation_edge_cases(spark, scratch, source, target, degrees, arrivals):
    d = _graph(spark, scratch, SMALL)
    row = H.multi_source_separation(spark, d, [source], target).first()
    assert (row["degrees"], row["arrivals"]) == (degrees, arrivals)


@pytest.mark.parametrize("source,target,path", [
    (1, 3, [1, 3]), (1, 4, [1, 2, 4]), (1, 5, [1, 2, 4, 5]), (5, 1, []), (1, 1, [1, 2, 1]),
    (7, 7, [7, 7])])
def test_separation_path_edge_cases(spark, scratch, source, target, path):
    d = _graph(spark, scratch, SMALL)
    rows = sorted(H.separation_path(spark, d, source, target).collect())
    assert [(r["step"], r["hero_id"]) for r in rows] == list(enumerate(path))


def test_triangles_and_exact_reach(spark, scratch):
    d = _graph(spark, scratch, SMALL)
    got = {r["hero_id"]: (r["neighbours"], r["triangles"]) for r in H.hero_triangles(spark, d).collect()}
    assert got == {1: (2, 0), 2: (2, 0), 3: (2, 0), 4: (3, 0), 5: (1, 0), 6: (0, 0), 7: (0, 0)}
    for hops, want in ((0, 1), (1, 3), (2, 4), (3, 5)):
        reach = {r["hero_id"]: r["reach"] for r in H.hero_reach_exact(spark, d, hops).collect()}
        assert reach[1] == want and reach[6] == reach[7] == 1


def test_degrees_and_tie(spark, scratch):
    d = _graph(spark, scratch, SMALL)
    got = {r["hero_id"]: r["degree"] for r in H.hero_degrees(spark, d).collect()}
    assert got == {1: 3, 2: 2, 3: 2, 4: 3, 6: 0, 7: 1}
    assert H.most_connected_hero(spark, d).first()["hero_id"] == 4


def test_chain_depth_limit(spark, scratch):
    d = _graph(spark, scratch, [f"{i} {i + 1}" for i in range(11)])
    got = {r["source_id"]: r["degrees"] for r in H.multi_source_separation(spark, d, [0], 10).collect()}
    assert got == {0: 10}
    assert H.multi_source_separation(spark, d, [0], 11).first()["degrees"] is None


def test_components_on_long_chain(spark, scratch):
    d = _graph(spark, scratch, [f"{i + 1} {i}" for i in range(300)] + ["1000 1001", "2000"])
    got = {r["hero_id"]: (r["component"], r["size"])
           for r in H.hero_connected_components(spark, d).collect()}
    assert all(got[i] == (0, 301) for i in range(301))
    assert got[1000] == got[1001] == (1000, 2) and got[2000] == (2000, 1)


def _exact_pagerank(edges, verts, d=0.85, iters=500):
    n = len(verts)
    out = collections.Counter(s for s, _ in edges)
    w = collections.Counter(edges)
    rank = {v: 1.0 / n for v in verts}
    for _ in range(iters):
        dang = sum(rank[v] for v in verts if out[v] == 0)
        new = {v: (1 - d) / n + d * dang / n for v in verts}
        for (s, t), k in w.items():
            new[t] += d * rank[s] * k / out[s]
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = [(r[0], r[1]) for r in H.hero_edges(spark, sf001).collect()]
    verts = {v for e in edges for v in e} | {r[0] for r in H.hero_degrees(spark, sf001).collect()}
    want = _exact_pagerank(edges, verts)
    got = {r["hero_id"]: r["rank"] for r in H.hero_pagerank(spark, sf001).collect()}
    assert set(got) == verts
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - want[v]) <= 1e-6 * want[v] for v in verts)


def test_approx_reach_against_exact(spark, sf001):
    edges = collections.defaultdict(set)
    for s, t in H.hero_edges(spark, sf001).collect():
        edges[s].add(t)
    got = {r["hero_id"]: r["reach"] for r in H.approx_hero_reach(spark, sf001).collect()}
    starters = {r[0] for r in H.hero_degrees(spark, sf001).collect()}
    assert set(got) == starters
    errs = []
    for v in starters:
        seen, frontier = {v}, {v}
        for _ in range(3):
            frontier = {t for s in frontier for t in edges[s]} - seen
            seen |= frontier
        errs.append(abs(got[v] - len(seen)) / len(seen))
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_empty_graph(spark, scratch):
    d = _graph(spark, scratch, ["", "x y"])
    assert H.hero_pagerank(spark, d).count() == 0
    assert H.hero_connected_components(spark, d).count() == 0
    assert H.hero_degrees(spark, d).count() == 0
    assert H.multi_source_separation(spark, d, [1], 2).first()["degrees"] is None
