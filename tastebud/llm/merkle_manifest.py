"""Merkle trees over document tables, and proofs of single documents.

Documents of one language are the leaves of a tree, in the order of their ids;
every eight neighbours are hashed to a node of the next level until one is left.
The trees' tops, in the order of the languages, are joined to one root the same
way.  All levels are kept as rows that name their parent and hold their siblings'
hashes.  A recursive query climbs these rows from every document: it appends the
siblings, which make up the document's proof, and folds the hash of the document
as it was received.  A received document is right if the climb ends at the root.

Eight neighbouring leaves share their path, so they climb in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators.indexing import number_rows
from tastebud.session import work_path

FANOUT = 8
# Rows of one language, which may be most of them, are dealt over so many join keys.
SALTS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row, from its fields' lengths and values; ``-`` for a null."""
    def part(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(part, fields)).cast("binary"), 256))


def _parent_hash(children: Column) -> Column:
    """Hash of the children's digests, written as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(children)).cast("binary"), 256))


def _joined(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(b""), lambda a, b: F.concat(a, b))


def _join_trees(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Add the columns of each row's tree; ``trees`` has one row for each."""
    salted = trees.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", (F.col("place") % SALTS).cast("int")).join(salted, ["tree", "salt"]).drop("salt")


def _numbered(rows: DataFrame, order: list[str], scope: list[str]) -> DataFrame:
    """Add each row's place in its tree and the number of rows there."""
    numbered = number_rows(rows, order, scope, "place")
    return _join_trees(numbered, numbered.groupBy("tree").agg((F.max("place") + 1).alias("size")))


def _runs(nodes: DataFrame, *members: str) -> DataFrame:
    """Gather every eight neighbours: ``members`` in their order."""
    return (nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), *members))).alias("run"),
                 F.ceil(F.first("size") / FANOUT).alias("size")))


def _key(level: int) -> Column:
    return F.concat_ws("/", F.lit(level), "place", "tree")


def _grow(spark: SparkSession, nodes: DataFrame, level: int, path: str) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the levels above ``nodes`` (``tree``, ``place``, ``size``, ``node``,
    ``hash``).  Returns the links from nodes to parents, the top nodes, and the
    last level's number."""
    links, tops = [], []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tops.append(nodes.where("size = 1"))
        level += 1
        (_runs(nodes.where("size > 1"), "node", "hash")
         .withColumn("hash", _parent_hash(_joined(F.col("run.hash")))).withColumn("node", _key(level))
         .write.parquet(f"{path}/{level}"))
        runs = spark.read.parquet(f"{path}/{level}")
        child, at = F.col("run")[F.col("i")], F.col("i")
        links.append(runs.select("*", F.explode(F.sequence(F.lit(0), F.size("run") - 1)).alias("i")).select(
            child["node"].alias("node"), F.col("node").alias("parent"),
            _joined(F.slice("run.hash", F.lit(1), at)).alias("before"),
            _joined(F.slice("run.hash", at + 2, F.lit(FANOUT))).alias("after")))
        nodes = runs.drop("run")
        most = -(-most // FANOUT)
    return links, [*tops, nodes.where("size = 1")], level


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


CLIMB = """
with recursive climb (tree, place, node, leaves, proof) as (
  select tree, place, node, leaves, cast('' as binary) from {runs}
  union all
  select c.tree, c.place, l.parent,
    transform(c.leaves, x -> named_struct('doc_id', x.doc_id, 'leaf', x.leaf, 'folded',
      unhex(sha2(cast(lower(hex(l.before || x.folded || l.after)) as binary), 256)))),
    c.proof || l.before || l.after
  from climb c join {links} l on l.node = c.node)
select tree, place, leaves, proof from climb where node = :root
"""


def verify_documents(leaves: DataFrame) -> DataFrame:
    """Check received documents against the tree of the original ones.

    ``leaves`` has ``doc_id``, ``lang``, ``leaf`` (``leaf_hash`` of the original)
    and ``received`` (that of the document to check; null if it is missing, which
    fails).  Returns a row for each: ``doc_id``, ``leaf``, ``subroot`` (top of its
    language), ``root``, ``proof`` (all siblings, level by level), ``folded_root``
    (as the received document has it) and ``verified``.  Hashes are binary.

    Null languages form a tree of their own, before all others.  Null ids come first,
    and rows with equal ids are ordered by their hashes.  An empty table has no
    root and gives no rows.  Other columns are ignored."""
    spark = leaves.sparkSession
    path = work_path(spark, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    leaves.select("doc_id", tree.alias("tree"), "leaf", F.coalesce("received", F.lit(b"")).alias("received")).write.parquet(f"{path}/leaves")
    numbered = _numbered(spark.read.parquet(f"{path}/leaves"), ["doc_id", "leaf", "received"], ["tree"])
    # A language with one document has that leaf as its top.
    hashes, alone = F.col("run.leaf"), F.size("run") + F.col("place") == 1
    _runs(numbered, "doc_id", "leaf", "received").withColumn("node", _key(0)).withColumn(
        "hash", F.when(alone, hashes[0]).otherwise(_parent_hash(_joined(hashes)))).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")

    links, tops, level = _grow(spark, runs.drop("run"), 0, path)
    subroots = _union(tops).select("tree", "hash", "node")
    if subroots.isEmpty():
        return spark.createDataFrame([], f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf binary, subroot binary, "
                                         "root binary, proof binary, folded_root binary, verified boolean")
    # "-" sorts before "=", so null comes first.
    languages = _numbered(subroots.withColumnRenamed("tree", "language").withColumn("tree", F.lit("")), ["language"], [])
    upper, root, _ = _grow(spark, languages.select("tree", "place", "size", "hash", "node"), level, path)
    root = _union(root).first()

    def siblings(i: Column) -> Column:
        return F.concat(_joined(F.slice("run.leaf", F.lit(1), i)), _joined(F.slice("run.leaf", i + 2, F.lit(FANOUT))))

    def first_fold(x: Column, i: Column) -> Column:
        around = F.concat(_joined(F.slice("run.leaf", F.lit(1), i)), x["received"], _joined(F.slice("run.leaf", i + 2, F.lit(FANOUT))))
        return F.struct(x["doc_id"].alias("doc_id"), x["leaf"].alias("leaf"),
                        F.when(alone, x["received"]).otherwise(_parent_hash(around)).alias("folded"))

    start = runs.select("tree", "place", "node", F.transform("run", first_fold).alias("leaves"))
    links = _union([*links, *upper]) if links or upper else spark.createDataFrame(
        [], "node string, parent string, before binary, after binary")
    limit = spark.conf.get(_ROW_LIMIT)
    # The limit guards against endless recursion; this one ends at the root.
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        spark.sql(CLIMB, {"root": root.node}, runs=start, links=links).write.parquet(f"{path}/climb")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
    climbed = spark.read.parquet(f"{path}/climb").withColumnRenamed("leaves", "run")
    return (_join_trees(climbed, subroots.select("tree", F.col("hash").alias("subroot")))
            .select("subroot", "proof", "run", F.posexplode("run").alias("i", "x"))
            .select("x.doc_id", "x.leaf", "subroot", F.lit(root.hash).alias("root"),
                    F.concat(siblings(F.col("i")), "proof").alias("proof"), F.col("x.folded").alias("folded_root"),
                    (F.col("x.folded") == F.lit(root.hash)).alias("verified")))
