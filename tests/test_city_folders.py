"""Every city key and name survives being written to per-city folders."""

from tastebud.operators import factorization
from tastebud.plans.cities import read_indexed_ratings_folder, write_indexed_ratings
from tastebud.sources import writers

# Made up for the test.
KEYS = [None, "", "-", "--", "-\n", "O'Fallon", "a/b=c", "007", "Lakemont"]


def test_city_keys_round_trip(spark, tmp_path):
    lines = spark.createDataFrame([(k, f"{i}|one\ntwo") for i, k in enumerate(KEYS)], "city_key string, line string")
    path = str(tmp_path / "names")
    writers.write_city_lines(lines, path, writers.NAME_END)
    back = writers.read_city_lines(spark, path, writers.NAME_END)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in lines.collect()} and back.count() == len(KEYS)


def test_one_city_is_read(spark, tmp_path):
    rows = spark.createDataFrame([(k, i, i, 4.0) for i, k in enumerate(KEYS)],
                                 "city_key string, user_index bigint, business_index bigint, stars double")
    write_indexed_ratings(rows, str(tmp_path / "ratings"))
    factors = rows.selectExpr("city_key", "'user' as kind", "string(user_index) as id",
                              "array(float(1)) as features", "4 as rank")
    factorization.save_factors(factors, str(tmp_path / "factors"))
    for i, key in enumerate(KEYS[1:], 1):
        assert [r.user_index for r in read_indexed_ratings_folder(spark, str(tmp_path / "ratings"), key).collect()] == [i]
        assert [(r.city_key, r.id) for r in factorization.load_factors(spark, str(tmp_path / "factors"), key).collect()] == [
            (key, str(i))]
