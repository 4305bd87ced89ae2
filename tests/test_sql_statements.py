"""Reports against the same results stated in SQL over the raw tables and run by DuckDB."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import bank, cases, payments
from oracle import assert_same_rows, duck

CASES = [(mod, n[:-4].lower()) for mod in (payments, bank, cases) for n in sorted(dir(mod)) if n.endswith("_SQL")]
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, folder, mod, name):
    assert_same_rows(getattr(mod, name)(spark, folder), duck(folder), getattr(mod, f"{name.upper()}_SQL"))
