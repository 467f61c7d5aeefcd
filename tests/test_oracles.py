"""Every analysis that has a DuckDB statement must return the same rows as
that statement over the same tables (the odd copy: nulls, repeats, dirt)."""

import importlib
import os

import pytest

from compare import diff

PLAN_MODULES = ["reviews", "ratings", "graph", "cells", "cities", "api", "topics", "streams", "sentiment", "serving", "models", "warehouse"]
RENAMED = {"review_datasets_etl": ("reviews", "review_datasets"),
           "user_business_graph_report": ("graph", "user_business_graph")}


def _cases():
    cases = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"tastebud.plans.{mod_name}")
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[: -len("_SQL")].lower()
            if name in RENAMED:
                m, fn = RENAMED[name]
                func = getattr(importlib.import_module(f"tastebud.plans.{m}"), fn)
            else:
                func = getattr(mod, name, None)
            if func is None:
                continue
            cases.append(pytest.param(func, getattr(mod, attr), id=name))
    return cases


@pytest.mark.parametrize("func,sql", _cases())
def test_matches_duckdb(spark, data_root, func, sql):
    odd = os.path.join(data_root, "odd")
    tables = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")
    d = diff(func(spark, tables), sql, tables)
    assert d == "", d
