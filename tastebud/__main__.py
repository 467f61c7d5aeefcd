"""Command line: ``python -m tastebud <job> ...``.

Jobs read Parquet tables and write their outputs to the given folders.
``analysis NAME TABLES OUT`` runs any named analysis over a folder of tables
and writes its result as Parquet.  Set ``--master`` for a local run; on a
cluster use spark-submit, where the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import os

from tastebud.plans import api, cells, cities, graph, models, ratings, reviews, sentiment, serving, streams, tables, topics, warehouse
from tastebud.session import build_session
from tastebud.streaming import activity, ingest, opinions, recommend

ANALYSES = {}
for _mod in (reviews, ratings, graph, cells, cities, models, api, topics, streams, sentiment, serving, warehouse):
    for _name in dir(_mod):
        _fn = getattr(_mod, _name)
        if (callable(_fn) and not _name.startswith("_") and getattr(_fn, "__module__", "") == _mod.__name__
                and _fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                and str(getattr(_fn, "__annotations__", {}).get("return")) == "DataFrame"):
            ANALYSES[_name] = _fn


def _t(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tastebud", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("analysis", help="run a named analysis and write its result")
    a.add_argument("name", choices=sorted(ANALYSES))
    a.add_argument("tables")
    a.add_argument("out")
    e = sub.add_parser("etl", help="dumps -> labeled reviews, rating triples, item names per city")
    e.add_argument("tables")
    e.add_argument("out")
    x = sub.add_parser("index-export", help="dense per-city integer rating triples")
    x.add_argument("tables")
    x.add_argument("out")
    x.add_argument("--cities", nargs="*")
    s = sub.add_parser("similarity", help="item neighbor lists from the rating log")
    s.add_argument("tables")
    s.add_argument("out")
    g = sub.add_parser("graph", help="graph report and id,in_degree lines")
    g.add_argument("tables")
    g.add_argument("out")
    m = sub.add_parser("train-models", help="per-city ALS models and metrics")
    m.add_argument("tables")
    m.add_argument("model_dir")
    c = sub.add_parser("cells", help="apply every cell change batch to a keyed table")
    c.add_argument("tables")
    c.add_argument("table")
    k = sub.add_parser("classify", help="sentiment classifier over a labeled JSON folder")
    k.add_argument("labeled")
    k.add_argument("--technique", default="nb", choices=["nb", "svm", "lr", "dt"])
    k.add_argument("--target", default="positive", choices=["positive", "negative", "stars"])
    k.add_argument("--percent", type=float, default=85)
    r = sub.add_parser("ingest-reviews", help="stream review messages into the keyed review table")
    r.add_argument("source")
    r.add_argument("table")
    r.add_argument("checkpoint")
    r.add_argument("--once", action="store_true", help="process what is available, then stop")
    b = sub.add_parser("ingest-businesses", help="stream business updates into the keyed business table")
    b.add_argument("source")
    b.add_argument("table")
    b.add_argument("checkpoint")
    b.add_argument("--once", action="store_true", help="process what is available, then stop")
    n = sub.add_parser("label-reviews", help="stream review messages through a saved sentiment classifier, trained first if absent")
    n.add_argument("source")
    n.add_argument("tables")
    n.add_argument("model_dir")
    n.add_argument("out")
    n.add_argument("checkpoint")
    n.add_argument("--technique", default="nb", choices=["nb", "svm", "lr", "dt"])
    n.add_argument("--target", default="positive", choices=["positive", "negative"])
    n.add_argument("--once", action="store_true")
    v = sub.add_parser("serve", help="load the serving tables from the dumps and bring them up to date from the topics")
    v.add_argument("source")
    v.add_argument("tables")
    v.add_argument("location")
    i = sub.add_parser("import-dumps", help="original dump files -> the line tables that other jobs read")
    i.add_argument("businesses")
    i.add_argument("reviews")
    i.add_argument("out")
    w = sub.add_parser("warehouse", help="merge dumped and streamed reviews into one table that SQL finds by name")
    w.add_argument("tables")
    w.add_argument("location")
    w.add_argument("--name", default="current_reviews")
    f = sub.add_parser("refresh-models", help="fit models on merged reviews and keep each city's better one")
    f.add_argument("tables")
    f.add_argument("current_dir")
    f.add_argument("model_dir")
    t = sub.add_parser("city-activity", help="stream reviews and requests into daily figures of each city")
    t.add_argument("source")
    t.add_argument("tables")
    t.add_argument("table")
    t.add_argument("checkpoint")
    t.add_argument("--once", action="store_true")
    q = sub.add_parser("answer-requests", help="stream recommendation requests against saved models")
    q.add_argument("source")
    q.add_argument("model_dir")
    q.add_argument("sink")
    q.add_argument("checkpoint")
    q.add_argument("--once", action="store_true")
    args = p.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.job == "analysis":
        ANALYSES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    elif args.job == "etl":
        print(reviews.run_review_datasets_job(spark, _t(args.tables, "business_json"),
                                              _t(args.tables, "review_json"), args.out))
    elif args.job == "index-export":
        cities.run_city_index_export(spark, _t(args.tables, "business_json"), _t(args.tables, "review_json"),
                                     args.out, args.cities or None)
    elif args.job == "similarity":
        ratings.run_item_similarity_job(spark, _t(args.tables, "rating_log"), _t(args.tables, "item_names"),
                                        args.out)
    elif args.job == "graph":
        report = graph.run_graph_job(spark, _t(args.tables, "graph_vertices"), _t(args.tables, "rating_log"),
                                     os.path.join(args.out, "in_degrees"))
        report.write.mode("errorifexists").parquet(os.path.join(args.out, "report"))
    elif args.job == "train-models":
        models.train_city_models(spark, tables.ratings_by_city(spark, args.tables), args.model_dir).show()
    elif args.job == "cells":
        log = spark.read.parquet(_t(args.tables, "cell_log"))
        cells.run_cell_batches(spark, log, "cells", args.table)
    elif args.job == "classify":
        sentiment.run_classifier_job(spark, args.labeled, args.technique, args.target, args.percent)
    elif args.job == "serve":
        serving.refresh_serving_tables(spark, tables.labeled(spark, args.tables), ingest.topic_stream(spark, args.source), args.location)
    elif args.job == "import-dumps":
        print(warehouse.import_dump_files(spark, args.businesses, args.reviews, args.out))
    elif args.job == "warehouse":
        inputs = (tables.read_table(spark, args.tables, t) for t in ("review_json", "business_json", "topic_messages"))
        warehouse.load_review_warehouse(spark, *inputs, args.location, args.name)
    elif args.job == "refresh-models":
        models.refresh_city_models(spark, warehouse.warehouse_ratings(spark, args.tables), args.current_dir, args.model_dir).show()
    elif args.job in ("ingest-reviews", "ingest-businesses", "label-reviews", "city-activity", "answer-requests"):
        trigger = {"availableNow": True} if args.once else None
        stream = ingest.topic_stream(spark, args.source)
        if args.job == "ingest-reviews":
            q = ingest.ingest_reviews(stream, args.table, args.checkpoint, trigger)
        elif args.job == "ingest-businesses":
            q = ingest.ingest_businesses(stream, args.table, args.checkpoint, trigger)
        elif args.job == "city-activity":
            q = activity.start_city_activity(stream, tables.businesses(spark, args.tables, ["line_no", "business_id", "city"]),
                                             args.table, args.checkpoint, trigger)
        elif args.job == "label-reviews":
            model = opinions.saved_classifier(spark, lambda: tables.labeled(spark, args.tables), args.model_dir,
                                              args.technique, args.target)
            q = opinions.label_reviews(stream, model, args.out, args.checkpoint, args.target, trigger)
        else:
            q = recommend.start_request_stream(stream, models.load_city_model(spark, args.model_dir),
                                               args.sink, args.checkpoint, 3, trigger)
        ingest.run_to_end(q)


if __name__ == "__main__":
    main()
