"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same landed tables."""

from __future__ import annotations

import importlib

import pytest

from compare import compare, duck

MODULES = ["candles", "features", "trades", "predictions", "live", "models"]


def _pairs():
    for name in MODULES:
        module = importlib.import_module(f"tickline.plans.{name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                yield pytest.param(module, job, attr, id=job)


@pytest.mark.parametrize("module,job,const", list(_pairs()))
@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, size, module, job, const):
    tables = f"{data_root}/{size}"
    got = getattr(module, job)(spark, tables).collect()
    expected = duck(tables).execute(getattr(module, const)).fetchall()
    ok, message = compare(got, expected)
    assert ok, message
