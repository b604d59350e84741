"""Graph operators over a directed multigraph kept as adjacency text lines.

Iterative algorithms (breadth-first search, connected components, PageRank)
are driver loops over DataFrame steps. Each level touches only the current
frontier or the current labels; edges are partitioned by source once and
persisted, so a level shuffles the small frontier, not the graph. State is
checkpointed to the shared checkpoint folder every level, which cuts the
lineage and lets a lost executor be recovered from the last level instead
of from the start. The driver receives only one small count per level.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.functions.text import all_integer_tokens, integer_token, quoted_tokens
from castlight.functions.text import utf8_text, whitespace_tokens
from castlight.session import ensure_checkpoint_dir

HUB_BLOCK = 1_000_000  # edges of one vertex that lie in the same partition, about


# --- parsing ----------------------------------------------------------------

def tokenized_lines(lines: DataFrame) -> DataFrame:
    """``line_no, tokens, valid``: white-space tokens and whether all are integers."""
    tokens = whitespace_tokens(F.col("line"))
    return lines.select("line_no", tokens.alias("tokens")).withColumn(
        "valid", all_integer_tokens(F.col("tokens")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines that are blank or hold a token that is not an integer."""
    return (tokenized_lines(lines).where(~F.col("valid"))
            .join(lines, "line_no").select("line_no", "line"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """``line_no, hero_id, tail``: the first id of each valid line and the later ids."""
    t = tokenized_lines(lines).where(F.col("valid"))
    # try_cast: the validity filter may be evaluated after this projection.
    ids = F.transform(F.col("tokens"), lambda x: x.try_cast("bigint"))
    return t.select("line_no", F.get(ids, 0).alias("hero_id"),
                    F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0))).alias("tail"))


def adjacency(lines: DataFrame) -> DataFrame:
    """``hero_id, neighbors``: all later ids of a hero's lines, in line order.

    This is the one operator that gathers a hero's whole list into a row, as
    its output demands; degrees and edges never do.
    """
    parts = valid_lines(lines).groupBy("hero_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "tail"))).alias("_parts"))
    return parts.select("hero_id", F.flatten(F.transform("_parts", lambda p: p["tail"]))
                        .alias("neighbors"))


def edges(lines: DataFrame) -> DataFrame:
    """``src, dst``: one row per later id of each valid line; repeats and self-links kept."""
    return valid_lines(lines).select(F.col("hero_id").alias("src"),
                                     F.explode("tail").alias("dst"))


def degrees(lines: DataFrame) -> DataFrame:
    """``hero_id, degree``: later ids summed over a hero's lines (0 for an id alone)."""
    return valid_lines(lines).groupBy("hero_id").agg(
        F.sum(F.size("tail")).cast("bigint").alias("degree"))


def vertices(lines: DataFrame) -> DataFrame:
    """Every hero id: line starters and every id named as a neighbour."""
    v = valid_lines(lines)
    return (v.select(F.col("hero_id").alias("id"))
             .unionByName(v.select(F.explode("tail").alias("id")))
             .distinct())


def parse_names(name_lines: DataFrame) -> DataFrame:
    """``line_no, hero_id, name`` from raw bytes: UTF-8 repaired, quoted names kept whole."""
    toks = quoted_tokens(utf8_text(F.col("line")))
    parsed = name_lines.select("line_no", toks.alias("t"))
    first = F.get(F.col("t"), 0)
    return (parsed.where((F.size("t") >= 2) & integer_token(first))
                  .select("line_no", first.try_cast("bigint").alias("hero_id"),
                          F.get(F.col("t"), 1).alias("name")))


def one_name(names: DataFrame) -> DataFrame:
    """``hero_id, name``: the smallest name of each id."""
    return names.groupBy("hero_id").agg(F.min("name").alias("name"))


# --- traversal --------------------------------------------------------------

class _Steps:
    """Edges, partitioned once by source and kept for a whole run.

    ``links`` has one row per edge: ``src``, ``dst`` and what else the edge carries. The
    edges of a source with more than ``block`` of them are cut into blocks that lie in
    different partitions; whoever follows them looks into each block.
    """

    def __init__(self, links: DataFrame, block: int):
        spark = links.sparkSession
        self._carried = [c for c in links.columns if c not in ("src", "dst")]
        n = F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int")
        self._hubs = (links.groupBy("src").agg(n.alias("blocks")).where("blocks > 1")
                      .checkpoint(eager=True))
        # A constant block number would drop out of the join's keys, and the edges, dealt by
        # both, would have to move each time; so it is a key only where there are hubs.
        self._keys = ["src"] if self._hubs.isEmpty() else ["src", "part"]
        if "part" in self._keys:
            links = links.join(self._hubs, "src", "left").withColumn(
                "part", F.pmod(F.hash("dst"), F.coalesce("blocks", F.lit(1))))
        self._edges = (links.select(*self._keys, "dst", *self._carried)
                       .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *self._keys)
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def ahead(self, frontier: DataFrame) -> DataFrame:
        """``frontier`` with ``id`` moved along every edge, beside what the edge carries."""
        rest = [c for c in frontier.columns if c != "id"]
        here = frontier.withColumnRenamed("id", "src")
        if "part" in self._keys:
            here = here.join(self._hubs, "src", "left").withColumn("part", F.explode(
                F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        return here.join(self._edges, self._keys).select(
            *rest, *self._carried, F.col("dst").alias("id"))

    def release(self) -> None:
        self._edges.unpersist()


def bfs_distances(edge_df: DataFrame, source: int, max_depth: int = 10,
                  block: int = HUB_BLOCK) -> DataFrame:
    """``id, distance``: least hop count from ``source`` for every vertex within
    ``max_depth`` hops; the source itself is at 0."""
    ensure_checkpoint_dir(edge_df.sparkSession)
    spark = edge_df.sparkSession
    steps = _Steps(edge_df.select("src", "dst").distinct(), block)
    visited = spark.createDataFrame([(int(source), 0)], "id long, distance int")
    frontier = visited.select("id")
    for depth in range(1, max_depth + 1):
        reached = (steps.ahead(frontier).distinct()
                   .join(visited.select("id"), "id", "left_anti").checkpoint(eager=True))
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached.withColumn("distance", F.lit(depth)))
        frontier = reached
    steps.release()
    return visited


def shortest_path(edge_df: DataFrame, source: int, target: int,
                  max_depth: int = 10) -> DataFrame:
    """``step, id``: the shortest walk of 1 to ``max_depth`` edges from source to target.

    Of several such walks it is the one with the smallest ids, compared from the source
    on; without one there are no rows. Distances to the target are found first. The walk
    then goes on to the nearest successor each time, which is one row for the driver.
    """
    spark = edge_df.sparkSession
    back = edge_df.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    left = bfs_distances(back, target, max_depth - 1)
    path, distance = [int(source)], None
    while distance != 0:
        ahead = edge_df.where(F.col("src") == F.lit(path[-1])).select(F.col("dst").alias("id"))
        best = left.join(ahead, "id", "left_semi").agg(F.min(F.struct("distance", "id"))).first()[0]
        if best is None:
            return spark.createDataFrame([], "step int, id long")
        distance = best["distance"]
        path.append(best["id"])
    return spark.createDataFrame(list(enumerate(path)), "step int, id long")


def multi_source_separation(edge_df: DataFrame, sources: Iterable[int], target: int,
                            max_depth: int = 10, block: int = HUB_BLOCK) -> DataFrame:
    """``source_id, degrees, arrivals`` for several sources, searched from both ends.

    ``degrees`` is the least n <= ``max_depth`` such that a walk of n edges
    leads from the source to ``target`` (so a source equal to the target
    gives its shortest cycle); ``arrivals`` counts the edges u -> target,
    repeats included, whose u lies at ``degrees - 1``.

    One search back from the target, shared by all sources, finds how far each vertex is
    from it and keeps the edges that lead one step nearer. It ends once it has met every
    source. The sources then move ahead along those edges only, so they never visit what
    is not on a shortest walk.
    """
    spark = edge_df.sparkSession
    ensure_checkpoint_dir(spark)
    starts = spark.createDataFrame([(s,) for s in sorted({int(s) for s in sources})], "source_id long")
    back = _Steps(edge_df.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct(), block)
    frontier = spark.createDataFrame([(int(target),)], "id long")
    met = spark.createDataFrame([], "id long, degrees int")
    nearer = []  # at n - 1: edges from vertices n steps away to those one step nearer
    for depth in range(1, max_depth + 1):
        ahead = (back.ahead(frontier.select("id", F.col("id").alias("to")))
                 .join(met, "id", "left_anti").select("id", "to").checkpoint(eager=True))
        if ahead.isEmpty():
            break
        nearer.append(ahead)
        frontier = ahead.select("id").distinct()
        met = met.union(frontier.withColumn("degrees", F.lit(depth)))
        if starts.join(met, starts["source_id"] == met["id"], "left_anti").isEmpty():
            break
    back.release()
    found = starts.join(met.withColumnRenamed("id", "source_id"), "source_id", "left").checkpoint(eager=True)
    walkers = spark.createDataFrame([], "source_id long, id long")
    for depth in range(len(nearer), 0, -1):
        walkers = walkers.union(found.where(F.col("degrees") == depth)
                                .select("source_id", F.col("source_id").alias("id")))
        if depth > 1:
            walkers = (walkers.join(nearer[depth - 1], "id")
                       .select("source_id", F.col("to").alias("id")).distinct())
    into_target = (edge_df.where(F.col("dst") == F.lit(int(target)))
                   .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_in")))
    arrivals = walkers.join(into_target, "id").groupBy("source_id").agg(F.sum("_in").alias("arrivals"))
    return found.join(arrivals, "source_id", "left").select(
        "source_id", "degrees", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"))


def separation(edge_df: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """``degrees, arrivals`` from one source to one target (see
    ``multi_source_separation``)."""
    return multi_source_separation(edge_df, [source], target, max_depth).drop("source_id")


# --- whole-graph algorithms -------------------------------------------------

def _to_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Per vertex ``u`` its neighbours ``v`` and the least of them and itself, ``m``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(least.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """``id, component``: the smallest vertex id of each vertex's component.

    Alternates two steps on the set of links until it stands still: every vertex
    links its larger neighbours to its least neighbour, then its smaller ones and
    itself. Both keep what is connected and never add links, and the end is a star
    around the least vertex of each component. Vertices are compared through a
    partial minimum and an ordinary join, which Spark can split at a hub; no step
    joins on a component's label.
    """
    ensure_checkpoint_dir(vertex_df.sparkSession)
    links = (edge_df.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint(eager=True))
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        large = (_to_least_neighbour(both).where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _to_least_neighbour(large)
        links = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).distinct()
                 .checkpoint(eager=True))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return (vertex_df.select("id").join(links.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component")))


def _pagerank_step(ranks: DataFrame, base: DataFrame, shares: _Steps, damping: float,
                   n: int, dangling: float) -> DataFrame:
    inflow = (shares.ahead(ranks.select("id", "rank")).groupBy("id")
              .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
    return (base.join(inflow, "id", "left")
            .select("id", "has_out",
                    (F.lit((1 - damping) / n) + F.lit(damping) *
                     (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank")))


def _dangling_mass(ranks: DataFrame) -> float:
    return ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0


def pagerank(vertex_df: DataFrame, edge_df: DataFrame, damping: float = 0.85,
             tol: float = 1e-7, max_iter: int = 300, check_every: int = 5,
             block: int = HUB_BLOCK) -> DataFrame:
    """``id, rank``: stationary PageRank with repeated edges as weights.

    Rank leaking from vertices without out-edges is spread evenly over all
    vertices, so ranks sum to 1. Edges stay where they are from the first iteration
    on; only ranks and their sums move. Each iteration is one job: the new ranks are
    cached while their dangling mass (one number, needed by the next
    iteration) is summed. Every ``check_every`` iterations the ranks are
    checkpointed, cutting the lineage, and the loop stops once no rank
    changed by more than ``tol`` relative over those iterations.
    """
    spark = vertex_df.sparkSession
    ensure_checkpoint_dir(spark)
    n = vertex_df.count()
    if n == 0:
        return spark.createDataFrame([], "id long, rank double")
    weights = edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("_W"))
    shares = _Steps(weights.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("_W")).alias("p")), block)
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    base = (vertex_df.select("id").join(has_out, "id", "left")
            .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
            .checkpoint(eager=True))
    ranks = base.select("id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = _dangling_mass(ranks)
    done = 0
    while done < max_iter:
        previous, cached = ranks, []
        for _ in range(min(check_every, max_iter - done)):
            ranks = _pagerank_step(ranks, base, shares, damping, n, dangling)
            ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(ranks)
            dangling = _dangling_mass(ranks)
            done += 1
        ranks = ranks.checkpoint(eager=True)
        for c in cached:
            c.unpersist()
        change = (ranks.alias("a").join(previous.alias("b"), "id")
                  .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("b.rank")))
                  .first()[0])
        if change is not None and change < tol:
            break
    else:
        raise ArithmeticError(f"ranks have not settled after {max_iter} iterations")
    shares.release()
    return ranks.select("id", "rank")


def mutual_links(edge_df: DataFrame) -> DataFrame:
    """``a, b, ab, ba`` for pairs a < b with edges both ways, counted with repeats."""
    counts = (edge_df.where(F.col("src") != F.col("dst"))
              .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    fwd = counts.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("ab"))
    back = counts.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("ba"))
    return fwd.join(back, ["a", "b"], "inner")


def triangles(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """``id, neighbours, triangles`` of every vertex, edges taken without direction.

    Each link points from the end with fewer neighbours to the other, so even a hub
    points to few others. A vertex sends each of its successors the list of those after it,
    which is compared with the successor's own. So every triangle is found once, and pairs
    of successors never move as rows.
    """
    ensure_checkpoint_dir(vertex_df.sparkSession)
    links = (edge_df.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .distinct().checkpoint(eager=True))
    size = (links.select(F.explode(F.array("a", "b")).alias("u"))
            .groupBy("u").agg(F.count(F.lit(1)).alias("n")))
    one, other = F.struct("n", F.col("a").alias("id")), F.struct(F.col("m").alias("n"), F.col("b").alias("id"))
    ahead = (links.join(size.toDF("a", "n"), "a").join(size.toDF("b", "m"), "b")
             .select(F.least(one, other)["id"].alias("u"), F.greatest(one, other).alias("v"))
             .groupBy("u").agg(F.transform(F.array_sort(F.collect_list("v")), lambda v: v["id"]).alias("near"))
             .checkpoint(eager=True))
    later = ahead.select("u", F.posexplode("near").alias("i", "a"), "near").select(
        "u", "a", F.slice("near", F.col("i") + 2, F.size("near")).alias("later"))
    closed = later.where(F.size("later") > 0).join(ahead.toDF("a", "near"), "a").select(
        "u", "a", F.explode(F.array_intersect("later", "near")).alias("b"))
    corners = (closed.select(F.explode(F.array("u", "a", "b")).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertex_df.join(size.select(F.col("u").alias("id"), F.col("n").alias("neighbours")),
                           "id", "left").join(corners, "id", "left")
            .fillna(0, ["neighbours", "triangles"]).select("id", "neighbours", "triangles"))


def reach_sketches(vertex_df: DataFrame, edge_df: DataFrame, hops: int, lg_k: int = 12) -> DataFrame:
    """``id, reach``: estimated distinct vertices within ``hops`` edges, itself included.

    Each vertex holds a HyperLogLog sketch of what it reaches; a hop merges
    the sketches of its out-neighbours into its own. A sketch has a fixed
    size, so state per vertex stays bounded however large the reach grows.
    """
    spark = vertex_df.sparkSession
    ensure_checkpoint_dir(spark)
    e = edge_df.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    own = vertex_df.groupBy("id").agg(F.hll_sketch_agg("id", lg_k).alias("sk"))
    own = own.checkpoint(eager=True)
    current = own
    for _ in range(hops):
        pulled = (e.join(current, e["dst"] == current["id"])
                  .select(F.col("src").alias("id"), "sk"))
        current = (own.unionByName(pulled).groupBy("id")
                   .agg(F.hll_union_agg("sk", True).alias("sk")))
        current = current.checkpoint(eager=True)
    e.unpersist()
    return current.select("id", F.hll_sketch_estimate("sk").cast("double").alias("reach"))
