"""Every query that has reference SQL must return what DuckDB returns over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_matches

MODULES = ("sources.files", *(f"plans.{m}" for m in (
    "pareto", "sales", "extracts", "stock", "catalog", "pricing", "members", "feed",
    "products", "warehouse", "baskets", "trade", "valuation", "ledger", "replenishment")))


def _cases():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"panier.{name}")
        for attr in sorted(dir(mod)):
            if attr.startswith("run_") and hasattr(mod, attr[4:].upper() + "_SQL"):
                out.append((name, attr[4:]))
    return out


CASES = _cases()
# Spark and DuckDB round halves differently in the last decimal of these.
ROUNDED = {"revenue_change_breakdown": 1.5e-4}


def _dirs():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    dirs = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("folder", _dirs() or [None])
@pytest.mark.parametrize("module,query", CASES)
def test_query_matches_reference_sql(spark, module, query, folder):
    if folder is None:
        pytest.skip("TEST_DATA_DIR is not set")
    mod = importlib.import_module(f"panier.{module}")
    df = getattr(mod, f"run_{query}")(spark, folder)
    assert_matches(df, folder, getattr(mod, query.upper() + "_SQL"), ROUNDED.get(query, 1e-6))


def test_many_queries_have_reference_sql():
    assert len(CASES) >= 50
