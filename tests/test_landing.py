"""Daily upserts: days merged in order, reruns change nothing, catch-up equals one pass."""

from __future__ import annotations

import datetime as dt
import os

from sparsely.operators.product import matmul
from sparsely.plans.landing import ProductTable, merge_by_landing_day


def made_up_inbox(spark):
    # made-up landing lines: three landing days, a late file, a copy and invalid lines
    rows = []
    stamp = {1: dt.datetime(2026, 11, 1, 9), 2: dt.datetime(2026, 11, 2, 23, 59), 3: dt.datetime(2026, 11, 4, 0, 1)}
    rows += [("inbox/dt=2026-11-01/a.csv", n + 1, line, stamp[1]) for n, line in enumerate(["0,0,1", "1,1,2", "bad"])]
    rows += [("inbox/dt=2026-11-02/b.csv", n + 1, line, stamp[2]) for n, line in enumerate(["1,0,3", "", "2,1,-1"])]
    rows += [("inbox/dt=2026-11-01/c.csv", n + 1, line, stamp[3]) for n, line in enumerate(["0,1,4", "0,1,Inf"])]
    rows += [("inbox/dt=2026-11-02/b-copy.csv", n + 1, line, stamp[3]) for n, line in enumerate(["1,0,3", "", "2,1,-1"])]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string, landed_at timestamp")


def right_matrix(spark):
    return spark.createDataFrame([(0, 0, 2.0), (0, 1, 1.0), (1, 0, 5.0), (1, 1, 0.5)], "i bigint, j bigint, v double")


def expected(spark, lines):
    from sparsely.plans.landing import classify

    valid = classify(lines).where("status = 'valid'").select("i", "j", "v")
    return {(r.i, r.j): r.v for r in matmul(valid, right_matrix(spark)).collect()}


def test_merge_rerun_and_catch_up(spark, workdir):
    lines = made_up_inbox(spark)
    root = os.path.join(workdir, "product")
    store = merge_by_landing_day(lines, right_matrix(spark), root)
    assert len(store.merged_days()) == 3
    first = {(r.i, r.j): r.v for r in store.cells().collect()}
    assert first == expected(spark, lines)
    assert sorted(r.line for r in store.quarantine().collect()) == ["", "", "0,1,Inf", "bad"]
    # a rerun over the same lines leaves the table as it is
    again = merge_by_landing_day(lines, right_matrix(spark), root)
    assert again.version() == store.version() == 3
    assert {(r.i, r.j): r.v for r in again.cells().collect()} == first


def test_days_landing_later_are_added(spark, workdir):
    lines = made_up_inbox(spark)
    root = os.path.join(workdir, "product")
    merge_by_landing_day(lines.where("landed_at < '2026-11-03'"), right_matrix(spark), root)
    store = merge_by_landing_day(lines, right_matrix(spark), root)
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected(spark, lines)
    assert ProductTable(spark, root).version() == 3


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, workdir):
    right = right_matrix(spark)
    entries = lambda *rows: spark.createDataFrame([(i, 0, 1.0) for i in rows], "i bigint, j bigint, v double")
    none = spark.createDataFrame([], "path string, line_no bigint, line string")
    store = ProductTable(spark, os.path.join(workdir, "product"), range_rows=10)
    store.merge_classified(dt.date(2026, 11, 1), entries(-1, 5, 25), none, right)
    files = lambda: {f for f in store.cells().inputFiles()}
    before = files()
    store.merge_classified(dt.date(2026, 11, 2), entries(7, 1 << 62), none, right)
    kept = {f for f in before if "range=0/" not in f}
    assert len(kept) < len(before) and kept < files() and not (before - kept) & files()
    again = ProductTable(spark, store.root, range_rows=10)
    assert {r.i for r in again.cells().collect()} == {-1, 5, 7, 25, 1 << 62}
    touched = {(str(r.landing_date), r.i, r.before) for r in again.changes().collect()}
    assert touched == {("2026-11-01", i, None) for i in (-1, 5, 25)} | {("2026-11-02", i, None) for i in (7, 1 << 62)}


def test_copies_are_withdrawn_once(spark, workdir):
    lines, right = made_up_inbox(spark), right_matrix(spark)
    store = merge_by_landing_day(lines, right, os.path.join(workdir, "product"))
    changes = sorted(map(str, store.changes().collect()))
    copies = store.withdraw_copies(lines, right).collect()
    assert [(r.path, r.copy_of) for r in copies] == [("inbox/dt=2026-11-02/b-copy.csv", "inbox/dt=2026-11-02/b.csv")]
    exp = expected(spark, lines.where("path not like '%copy%'"))
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == exp
    again = ProductTable(spark, store.root)
    assert again.withdraw_copies(lines, right).collect() == [] and again.version() == store.version() == 4
    assert {(r.i, r.j): r.v for r in again.cells().collect()} == exp
    assert sorted(map(str, again.changes().collect())) == changes and again.withdrawn().collect() == copies


def test_catch_up_reads_the_right_operand_once(spark, workdir, monkeypatch):
    right_matrix(spark).write.parquet(f"{workdir}/right")
    files = []
    merge = ProductTable.merge_classified
    monkeypatch.setattr(ProductTable, "merge_classified", lambda self, day, entries, invalid, right, **counts: (
        files.append(right.inputFiles()), merge(self, day, entries, invalid, right, **counts))[1])
    lines = made_up_inbox(spark)
    store = merge_by_landing_day(lines, spark.read.parquet(f"{workdir}/right"), f"{workdir}/product")
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected(spark, lines)
    assert files == [[], [], []]
