"""Physical plans: no Python UDFs, no cartesian products, broadcast only when bounded."""

from __future__ import annotations

import os

from sparsely.functions.entries import as_entries
from sparsely.operators.product import matmul
from sparsely.plans.catalog import table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lineitem_operands(spark):
    li = table(spark, os.path.join(data_dir(), "sf0.001"), "lineitem")
    return as_entries(li, "l_partkey", "l_orderkey", "l_quantity"), as_entries(li, "l_orderkey", "l_suppkey", "l_quantity")


def test_row_clustered_plan_shuffles_no_products(spark):
    m, n = lineitem_operands(spark)
    plan = plan_text(matmul(m, n, strategy="rows"))
    assert "BroadcastHashJoin" in plan
    assert "Cartesian" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # one exchange for M by row, one broadcast; none between the join and the sum
    assert plan.count("Exchange hashpartitioning") == 1


def test_pruned_scan(spark):
    m, n = lineitem_operands(spark)
    plan = matmul(m, n, strategy="rows")._jdf.queryExecution().executedPlan().toString()
    assert "l_extendedprice" not in plan and "l_shipdate" not in plan


def test_large_right_side_is_not_broadcast(spark):
    m, n = lineitem_operands(spark)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(matmul(m, n, broadcast_entries=100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
