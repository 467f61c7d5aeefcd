"""Graph degrees and components; keyed-table state."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastebud.operators import graph as g
from tastebud.operators import keyed
from tastebud.plans import cells


def _graph(spark):
    listed = spark.createDataFrame([(v,) for v in [1, 2, 3, 10, 11, 12, 99]], "vertex_id bigint")
    ratings = spark.createDataFrame([(1, 10, 5.0), (1, 10, 4.0), (2, 10, None), (2, 11, 3.0), (3, 12, 1.0)],
                                    "user_id bigint, item_id bigint, stars double")
    return g.build_graph(listed, ratings)


def test_degrees_and_components(spark):
    v, e = _graph(spark)
    d = {r.vertex_id: (r.in_degree, r.out_degree) for r in g.degrees(v, e).collect()}
    assert d[10] == (3, 0) and d[11] == (1, 0) and d[12] == (1, 0) and d[99] == (0, 0) and d[1] == (0, 2)
    cc = {r.vertex_id: r.component for r in g.connected_components(v, e).collect()}
    assert cc == {1: 1, 2: 1, 10: 1, 11: 1, 3: 3, 12: 3, 99: 99}
    sv, se = g.subgraph(v, e, g.degrees(v, e).where(F.col("in_degree") > 0))
    assert se.count() == 0
    assert {r.vertex_id: r.component for r in g.connected_components(sv, se).collect()} == {10: 10, 11: 11, 12: 12}


def test_components_long_chain(spark):
    n = 300
    listed = spark.createDataFrame([(k,) for k in range(n)], "vertex_id bigint")
    ratings = spark.createDataFrame([(k + 1, k, 1.0) for k in range(n - 1) if k % 100 != 99],
                                    "user_id bigint, item_id bigint, stars double")
    v, e = g.build_graph(listed, ratings)
    cc = {r.vertex_id: r.component for r in g.connected_components(v, e).collect()}
    assert all(cc[k] == (k // 100) * 100 for k in range(n))


def test_components_fail_when_not_converged(spark):
    listed = spark.createDataFrame([(k,) for k in range(64)], "vertex_id bigint")
    ratings = spark.createDataFrame([(k + 1, k, 1.0) for k in range(63)], "user_id bigint, item_id bigint, stars double")
    v, e = g.build_graph(listed, ratings)
    with pytest.raises(g.NotConverged):
        g.connected_components(v, e, max_rounds=1)


def _rec(row, fam, q, ver, val, batch=0, op="put"):
    return (row, fam, q, ver, val, batch, op)


def test_keyed_table_put_get_scan_delete(spark):
    recs = spark.createDataFrame([
        _rec("r1", "grade", "", 1, "A"), _rec("r1", "course", "", 1, "x"), _rec("r1", "course", "math", 1, "90"),
        _rec("r1", "course", "art", 1, "80"), _rec("r2", "grade", "", 1, "B"), _rec("r2", "course", "math", 1, "70"),
    ], keyed.RECORD_SCHEMA)
    cells = keyed.visible_cells(recs)
    keys = spark.createDataFrame([("r1",)], "row_key string")
    assert keyed.get_rows(cells, keys).count() == 4
    assert cells.count() == 6
    assert keyed.delete_rows(cells, spark.createDataFrame([("r2",)], "row_key string")).count() == 4
    newer = spark.createDataFrame([_rec("r1", "course", "math", 5, "95", 1)], keyed.RECORD_SCHEMA)
    older = spark.createDataFrame([_rec("r1", "course", "math", 0, "10", 2)], keyed.RECORD_SCHEMA)
    state = keyed.upsert(keyed.upsert(recs, newer), older)
    got = {(r.row_key, r.family, r.qualifier): r.value for r in keyed.visible_cells(state).collect()}
    assert got[("r1", "course", "math")] == "95" and got[("r1", "course", "art")] == "80" and len(got) == 6


def test_tombstone_survives_later_batches(spark):
    recs = spark.createDataFrame([_rec("r1", "f", "a", 5, "old"), _rec("r1", None, None, 10, None, 0, "delete")],
                                 keyed.RECORD_SCHEMA)
    late = spark.createDataFrame([_rec("r1", "f", "a", 7, "late", 1), _rec("r1 ", "f", "a", 7, "other", 1)],
                                 keyed.RECORD_SCHEMA)
    state = keyed.upsert(keyed.compact(recs), late)
    got = {(r.row_key, r.qualifier): r.value for r in keyed.visible_cells(state).collect()}
    assert got == {("r1 ", "a"): "other"}


def test_keyed_table_batches_and_replays(spark, tmp_path):
    keyed.ensure_table(spark, "test_cells", str(tmp_path / "t"))
    try:
        def apply(*records):
            keyed.apply_changes(spark, "test_cells", spark.createDataFrame(records, keyed.RECORD_SCHEMA))
            return {(r.row_key, r.qualifier): r.value for r in keyed.current_cells(spark, "test_cells").collect()}

        first = [_rec("u", "review", "text", 3, "new", 1), _rec("v", "business", "name", 1, "v", 1)]
        state = apply(*first)
        assert state == {("u", "text"): "new", ("v", "name"): "v"}
        assert apply(*first) == state
        assert apply(_rec("u", "review", "text", 2, "late", 2)) == state
        with pytest.raises(PySparkException):
            apply(_rec("u", "nope", "x", 9, "v", 3))
        assert apply(_rec("u", None, None, 10, None, 4, "delete")) == {("v", "name"): "v"}
        # Another catalog entry over the same folder finds the same cells.
        keyed.ensure_table(spark, "test_cells_again", str(tmp_path / "t"))
        assert keyed.current_cells(spark, "test_cells_again").count() == 1
    finally:
        for name in ("test_cells", "test_cells_again"):
            keyed.drop_table(spark, name)
    assert not spark.catalog.tableExists("test_cells")


def test_graph_degrees_read_ratings_once(spark, tmp_path):
    path = str(tmp_path / "ratings")
    spark.createDataFrame([(1, 9, 5.0), (1, 9, 4.0), (2, 9, 1.0), (9, 1, 3.0)],
                          "user_id bigint, item_id bigint, stars double").write.parquet(path)
    listed = spark.createDataFrame([(1,), (7,), (7,)], "vertex_id bigint")
    d = g.graph_degrees(listed, spark.read.parquet(path))
    assert {tuple(r) for r in d.collect()} == {(1, True, 1, 2), (2, False, 0, 1), (9, False, 3, 1), (7, True, 0, 0)}
    assert d._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_lifecycle_counts_cells_of_all_batches(spark, tmp_path):
    log = [_rec("a", "review", "text", 1, "x", 0), _rec("b", "review", "text", 1, "y", 0),
           _rec("c", "business", "name", 2, "z", 1), _rec("b", None, None, 3, None, 2, "delete")]
    spark.createDataFrame(log, keyed.RECORD_SCHEMA).write.parquet(str(tmp_path / "cell_log.parquet"))
    got = cells.keyed_table_lifecycle(spark, str(tmp_path), drop=True).collect()
    assert sorted(tuple(r) for r in got) == [("business", 1, 1), ("review", 1, 1)]
