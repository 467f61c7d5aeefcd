"""The user-to-item rating graph as DataFrames: vertices ``(vertex_id)`` and
directed edges ``(src, dst, stars)``, one edge per rating row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.session import checkpoint_root


def vertex_name(vid) -> "F.Column":
    """Display name of a vertex: 'node' followed by its decimal id."""
    return F.concat(F.lit("node"), F.col(vid).cast("string") if isinstance(vid, str) else vid.cast("string"))


def build_graph(listed: DataFrame, ratings: DataFrame):
    """``(vertices, edges)``: listed ids plus every rating endpoint, each id
    once (``listed`` tells which came from the list); one edge per rating."""
    edges = ratings.select(F.col("user_id").alias("src"), F.col("item_id").alias("dst"),
                           F.col("stars").cast("double").alias("stars"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"), F.lit(False).alias("listed"))
    lst = listed.select("vertex_id", F.lit(True).alias("listed"))
    vertices = lst.unionByName(ends).groupBy("vertex_id").agg(F.max("listed").alias("listed"))
    return vertices, edges


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices`` plus ``in_degree`` and ``out_degree`` (parallel edges count,
    0 when none).  Both ends of an edge come from one read of the edges, and
    counts are aggregated before the join, so a hot vertex contributes one row
    per map task."""
    end = lambda vid, i, o: F.struct(F.col(vid).alias("vertex_id"), F.lit(i).alias("i"), F.lit(o).alias("o"))
    counts = (edges.select(F.inline(F.array(end("src", 0, 1), end("dst", 1, 0)))).groupBy("vertex_id")
              .agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree")))
    return (vertices.join(counts, "vertex_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("in_degree", "out_degree")}))


def graph_degrees(listed: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(vertex_id, listed, in_degree, out_degree)`` of the whole graph, from
    one read of the ratings and one shuffle."""
    end = lambda vid, i, o: F.struct(F.col(vid).alias("vertex_id"), F.lit(False).alias("listed"),
                                     F.lit(i).alias("i"), F.lit(o).alias("o"))
    ends = ratings.select(F.inline(F.array(end("user_id", 0, 1), end("item_id", 1, 0))))
    ids = listed.select("vertex_id", F.lit(True).alias("listed"), F.lit(0).alias("i"), F.lit(0).alias("o"))
    return ids.unionByName(ends).groupBy("vertex_id").agg(
        F.max("listed").alias("listed"), F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))


def subgraph(vertices: DataFrame, edges: DataFrame, keep: DataFrame):
    """Vertices listed in ``keep`` (``vertex_id``) and edges with both ends kept."""
    ids = keep.select("vertex_id").distinct()
    v = vertices.join(ids, "vertex_id", "left_semi")
    e = (edges.join(ids.withColumnRenamed("vertex_id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("vertex_id", "dst"), "dst", "left_semi"))
    return v, e.select("src", "dst", "stars")


class NotConverged(RuntimeError):
    """Raised when connected components did not settle within the round limit."""


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct (larger, smaller) pairs of distinct endpoints."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    nbrs = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(F.col("u"), F.col("m").alias("v"))
    return nbrs.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(vertex_id, component)``: each vertex labeled with the smallest id in
    its undirected component (an isolated vertex labels itself).

    Large-star / small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its smallest vertex in O(log^2 n) rounds.  Each round's
    edge set is checkpointed to the shared checkpoint folder, which both cuts
    the growing lineage and lets a lost executor resume from the last round.
    Raises ``NotConverged`` instead of returning unsettled labels."""
    checkpoint_root(vertices.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    size = e.count()
    if size == 0:
        return vertices.select("vertex_id", F.col("vertex_id").alias("component"))
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        nxt_size = nxt.count()
        # Both sets are distinct: equal sizes and no new pair mean no change.
        same = nxt_size == size and nxt.exceptAll(e).limit(1).count() == 0
        e, size = nxt, nxt_size
        if same:
            labels = e.groupBy(F.col("u").alias("vertex_id")).agg(F.min("v").alias("component"))
            return (vertices.select("vertex_id").join(labels, "vertex_id", "left")
                    .select("vertex_id", F.coalesce("component", "vertex_id").alias("component")))
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")
