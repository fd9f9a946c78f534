"""Every table job against the SQL statement of what it returns, on the smallest tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from sparsely.plans import landing, sql
from tests.conftest import data_dir, duck_over
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_inbox_report(spark, scale):
    tables = os.path.join(data_dir(), scale)
    got = landing.inbox_report(spark, tables).toPandas()
    exp = duck_over(tables).execute(sql.load("inbox_file_report")).df()
    if getattr(exp["landed_at"].dt, "tz", None) is not None:
        exp["landed_at"] = exp["landed_at"].dt.tz_localize(None)
    got["day"] = got["day"].astype(str)
    exp["day"] = exp["day"].dt.date.astype(str)
    assert_same_rows(got[sorted(got.columns)], exp[sorted(exp.columns)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_inbox_product_changes(spark, scale):
    tables = os.path.join(data_dir(), scale)
    got = landing.inbox_product_changes(spark, tables).toPandas()
    con = duck_over(tables)
    con.execute("SET TimeZone = 'UTC'")
    exp = con.execute(sql.load("inbox_product_changes")).df()
    got["landing_date"] = got["landing_date"].astype(str)
    exp["landing_date"] = exp["landing_date"].dt.date.astype(str)
    assert_same_rows(got, exp)
