"""Whole jobs write their outputs, and the outputs read back as the analyses say."""

import os

from tastebud import __main__ as cli
from tastebud.plans import cities, reviews
from tastebud.session import table_path
from tastebud.sources import writers


def test_review_datasets_job(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    run = reviews.run_review_datasets_job(spark, table_path(tables, "business_json"),
                                          table_path(tables, "review_json"), str(tmp_path / "etl"))
    labeled = writers.read_labeled_reviews(spark, f"{run}/labeled")
    rows = reviews.review_datasets(spark, tables)
    assert labeled.count() == rows.count()
    triples = writers.read_city_lines(spark, f"{run}/ratings")
    assert sorted(r.line for r in triples.collect()) == sorted(
        r.line for r in writers.rating_triple_lines(rows).collect())
    bad = spark.read.parquet(f"{run}/quarantine/review").groupBy("reason").count().collect()
    assert {r.reason for r in bad} <= {"not_json", "missing_id", "bad_stars"}
    again = reviews.run_review_datasets_job(spark, table_path(tables, "business_json"),
                                            table_path(tables, "review_json"), str(tmp_path / "etl"))
    assert again != run
    (tmp_path / "etl" / "run=9999-unfinished").mkdir()
    assert writers.current_run(spark, str(tmp_path / "etl")) == again
    assert writers.current_run(spark, str(tmp_path / "none")) is None


def test_index_export_refuses_overwrite(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "idx")
    args = (spark, table_path(tables, "business_json"), table_path(tables, "review_json"), out)
    cities.run_city_index_export(*args)
    try:
        cities.run_city_index_export(*args)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_cli_analysis(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["analysis", "food_reviews_per_city", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


def test_classifier_job_on_labeled_folder(spark, data_root, tmp_path):
    import pytest
    from tastebud.plans import sentiment
    tables = os.path.join(data_root, "sf0.001")
    run = reviews.run_review_datasets_job(spark, table_path(tables, "business_json"),
                                          table_path(tables, "review_json"), str(tmp_path / "etl"))
    printed = []
    acc = sentiment.run_classifier_job(spark, f"{run}/labeled", "nb", "positive", 85, log=printed.append)
    assert 0.0 <= acc <= 1.0 and printed and "accuracy" in printed[0]
    with pytest.raises(ValueError):
        sentiment.run_classifier_job(spark, f"{run}/labeled", "nb", "positive", 120)


def test_profile_cells_load_rerun(spark, data_root, tmp_path):
    from tastebud.operators import keyed
    from tastebud.plans import cells
    from tastebud.plans.tables import labeled
    tables = os.path.join(data_root, "sf0.001")
    lab = labeled(spark, tables)

    def load():
        cells.load_profiles(spark, lab, "test_profiles", str(tmp_path / "profiles"))
        found = keyed.current_cells(spark, "test_profiles").select("row_key", "family", "qualifier", "value")
        return sorted(tuple(r) for r in found.collect())

    try:
        first = load()
        assert first == load()
        assert first == sorted(tuple(r) for r in cells.keyed_profiles_load(spark, tables).collect())
    finally:
        keyed.drop_table(spark, "test_profiles")


def test_business_names_file_has_one_name_each(spark, tmp_path):
    """Two copies of a business, made up for the test, under different names."""
    import json
    businesses = [json.dumps({"business_id": "B1", "name": n, "city": "Bay", "categories": ["Food"]}) for n in ("Old Name", "New Name")]
    review = json.dumps({"review_id": "R1", "user_id": "U1", "business_id": "B1", "stars": 4, "text": "Fine."})
    for name, lines in (("b", businesses), ("r", [review])):
        spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(str(tmp_path / name))
    run = reviews.run_review_datasets_job(spark, str(tmp_path / "b"), str(tmp_path / "r"), str(tmp_path / "etl"))
    assert [r.line for r in writers.read_city_lines(spark, f"{run}/names", writers.NAME_END).collect()] == ["0|New Name"]
