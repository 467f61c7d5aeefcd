"""Analyses of the user-to-item rating graph: degrees, subgraphs, triplets and
connected components."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators import graph as g
from tastebud.plans.tables import read_table
from tastebud.session import checkpoint_root, work_path

_LOG = logging.getLogger(__name__)


def load_graph(spark: SparkSession, tables_dir: str):
    """``(vertices, edges)`` from the vertex list and the rating log."""
    return g.build_graph(read_table(spark, tables_dir, "graph_vertices"),
                         read_table(spark, tables_dir, "rating_log"))


def _degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.graph_degrees(read_table(spark, tables_dir, "graph_vertices"),
                           read_table(spark, tables_dir, "rating_log"))


def load_rating_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its name, whether it was listed, and edge counts."""
    d = _degrees(spark, tables_dir)
    return d.select("vertex_id", g.vertex_name("vertex_id").alias("name"), "listed",
                    F.col("out_degree").alias("edges_out"), F.col("in_degree").alias("edges_in"))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every vertex."""
    return _degrees(spark, tables_dir).select("vertex_id", "in_degree", "out_degree")


def in_degree_lines(degrees: DataFrame) -> DataFrame:
    """``id,in_degree`` text of every vertex with in_degree > 0."""
    rated = degrees.where(F.col("in_degree") > 0)
    return rated.select("vertex_id", "in_degree",
                        F.concat_ws(",", F.col("vertex_id").cast("string"),
                                    F.col("in_degree").cast("string")).alias("line"))


def in_degree_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree lines of rated vertices, written as text and read back."""
    path = work_path(spark, "in-degrees")
    write_in_degrees(in_degree_lines(_degrees(spark, tables_dir)), path)
    parts = F.split("value", ",")
    return spark.read.text(path).select(F.get(parts, F.lit(0)).cast("bigint").alias("vertex_id"),
                                        F.get(parts, F.lit(1)).cast("bigint").alias("in_degree"),
                                        F.col("value").alias("line"))


def write_in_degrees(lines: DataFrame, out_dir: str) -> None:
    """Write the lines as a text folder, one file per task, nothing collected."""
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(out_dir)


def rating_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with both endpoint names.  A vertex's only attribute is its
    name, a function of its id, so no join with the vertex table is needed."""
    _, e = load_graph(spark, tables_dir)
    return e.select("src", g.vertex_name("src").alias("src_name"), "dst",
                    g.vertex_name("dst").alias("dst_name"), "stars")


def vertex_filtered_subgraph(spark: SparkSession, tables_dir: str,
                             bound: int = 700_000_000) -> DataFrame:
    """Edges whose two ends both have an id below ``bound``.  The number of
    vertices below it is logged."""
    v, e = load_graph(spark, tables_dir)
    _LOG.info("%d vertices kept", v.where(F.col("vertex_id") < bound).count())
    return e.where((F.col("src") < bound) & (F.col("dst") < bound)).select("src", "dst", "stars")


def _rated(e: DataFrame):
    """Vertices that receive ratings, and the edges between them."""
    items = e.select(F.col("dst").alias("vertex_id")).distinct()
    inner = e.join(items.withColumnRenamed("vertex_id", "src"), "src", "left_semi")
    return items, inner.select("src", "dst", "stars")


def rated_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices that receive ratings, with degrees inside that subgraph."""
    _, e = load_graph(spark, tables_dir)
    sv, se = _rated(e)
    return g.degrees(sv, se).select("vertex_id", F.col("in_degree").alias("sub_in"),
                                    F.col("out_degree").alias("sub_out"))


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component (smallest member id) of every vertex, with its name."""
    v, e = load_graph(spark, tables_dir)
    cc = g.connected_components(v, e)
    return cc.select("vertex_id", g.vertex_name("vertex_id").alias("name"), "component")


def rated_subgraph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the subgraph of rated vertices."""
    _, e = load_graph(spark, tables_dir)
    sv, se = _rated(e)
    return g.connected_components(sv, se)


def component_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, edges and edge-starting members of every component."""
    v, e = load_graph(spark, tables_dir)
    cc = g.connected_components(v, e)
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    labeled = e.join(cc.withColumnRenamed("vertex_id", "src"), "src")
    edge_counts = labeled.groupBy("component").agg(F.count(F.lit(1)).alias("edges"),
                                                   F.count_distinct("src").alias("users"))
    return (sizes.join(edge_counts, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).alias("edges"),
                    F.coalesce("users", F.lit(0)).alias("users")))


def user_business_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees, whole-graph component and rated-subgraph component per vertex."""
    _, e = load_graph(spark, tables_dir)
    checkpoint_root(spark)
    return _graph_report(_degrees(spark, tables_dir).checkpoint(), e)


def _graph_report(d: DataFrame, e: DataFrame) -> DataFrame:
    """Report over the vertices with their degrees ``d`` (checkpointed, as the
    component runs and the report all read them)."""
    cc = g.connected_components(d, e)
    rcc = g.connected_components(*_rated(e)).withColumnRenamed("component", "rated_component")
    return (d.join(cc, "vertex_id").join(rcc, "vertex_id", "left")
            .select("vertex_id", g.vertex_name("vertex_id").alias("name"), "in_degree",
                    "out_degree", "component", "rated_component"))


def run_graph_job(spark: SparkSession, vertices_path: str, ratings_path: str,
                  out_dir: str) -> DataFrame:
    """Whole graph job over Parquet inputs: writes ``id,in_degree`` lines of
    rated vertices to ``out_dir`` and returns the per-vertex report."""
    listed, ratings = spark.read.parquet(vertices_path), spark.read.parquet(ratings_path)
    checkpoint_root(spark)
    d = g.graph_degrees(listed, ratings).checkpoint()
    write_in_degrees(in_degree_lines(d), out_dir)
    return _graph_report(d, g.build_graph(listed, ratings)[1])


# DuckDB statements of the same results; components by recursive min-label
# propagation over the undirected edge set.
_GRAPH_SQL = """
WITH edges AS (SELECT user_id AS src, item_id AS dst, stars FROM rating_log),
verts AS (SELECT vertex_id, bool_or(listed) AS listed FROM (
            SELECT vertex_id, true AS listed FROM graph_vertices
            UNION ALL SELECT src, false FROM edges UNION ALL SELECT dst, false FROM edges)
          GROUP BY vertex_id),
deg AS (SELECT v.vertex_id, v.listed,
               coalesce((SELECT count(*) FROM edges e WHERE e.dst = v.vertex_id), 0) AS in_degree,
               coalesce((SELECT count(*) FROM edges e WHERE e.src = v.vertex_id), 0) AS out_degree
        FROM verts v)
"""
LOAD_RATING_GRAPH_SQL = _GRAPH_SQL + """
SELECT vertex_id, 'node' || vertex_id AS name, listed, out_degree AS edges_out, in_degree AS edges_in FROM deg"""
VERTEX_DEGREES_SQL = _GRAPH_SQL + "SELECT vertex_id, in_degree, out_degree FROM deg"
IN_DEGREE_EXPORT_SQL = _GRAPH_SQL + """
SELECT vertex_id, in_degree, vertex_id || ',' || in_degree AS line FROM deg WHERE in_degree > 0"""
RATING_TRIPLETS_SQL = _GRAPH_SQL + """
SELECT src, 'node' || src AS src_name, dst, 'node' || dst AS dst_name, stars FROM edges"""
VERTEX_FILTERED_SUBGRAPH_SQL = _GRAPH_SQL + """
SELECT src, dst, stars FROM edges WHERE src < 700000000 AND dst < 700000000"""
RATED_SUBGRAPH_SQL = _GRAPH_SQL + """
, kept AS (SELECT vertex_id FROM deg WHERE in_degree > 0),
  se AS (SELECT * FROM edges WHERE src IN (SELECT vertex_id FROM kept) AND dst IN (SELECT vertex_id FROM kept))
SELECT k.vertex_id,
       (SELECT count(*) FROM se WHERE se.dst = k.vertex_id) AS sub_in,
       (SELECT count(*) FROM se WHERE se.src = k.vertex_id) AS sub_out
FROM kept k"""
_CC_SQL = """
, und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
  reach AS (
    WITH RECURSIVE r(v, x) AS (
      SELECT vertex_id, vertex_id FROM verts
      UNION SELECT r.v, und.b FROM r JOIN und ON r.x = und.a)
    SELECT v AS vertex_id, min(x) AS component FROM r GROUP BY v),
  kept AS (SELECT vertex_id FROM deg WHERE in_degree > 0),
  se AS (SELECT * FROM edges WHERE src IN (SELECT vertex_id FROM kept) AND dst IN (SELECT vertex_id FROM kept)),
  sund AS (SELECT src AS a, dst AS b FROM se UNION SELECT dst, src FROM se),
  sreach AS (
    WITH RECURSIVE r(v, x) AS (
      SELECT vertex_id, vertex_id FROM kept
      UNION SELECT r.v, sund.b FROM r JOIN sund ON r.x = sund.a)
    SELECT v AS vertex_id, min(x) AS component FROM r GROUP BY v)
"""
GRAPH_COMPONENTS_SQL = _GRAPH_SQL + _CC_SQL + """
SELECT vertex_id, 'node' || vertex_id AS name, component FROM reach"""
RATED_SUBGRAPH_COMPONENTS_SQL = _GRAPH_SQL + _CC_SQL + "SELECT vertex_id, component FROM sreach"
COMPONENT_SIZE_SUMMARY_SQL = _GRAPH_SQL + _CC_SQL + """
SELECT c.component, count(*) AS vertices,
       coalesce(sum((SELECT count(*) FROM edges e WHERE e.src = c.vertex_id)), 0) AS edges,
       count(*) FILTER (WHERE (SELECT count(*) FROM edges e WHERE e.src = c.vertex_id) > 0) AS users
FROM reach c GROUP BY c.component"""
USER_BUSINESS_GRAPH_REPORT_SQL = _GRAPH_SQL + _CC_SQL + """
SELECT d.vertex_id, 'node' || d.vertex_id AS name, d.in_degree, d.out_degree, c.component,
       s.component AS rated_component
FROM deg d JOIN reach c USING (vertex_id) LEFT JOIN sreach s USING (vertex_id)"""
