"""Streams over landing folders: quarantine, product, restarts without repeats."""

from __future__ import annotations

import os


from sparsely.operators.product import matmul
from sparsely.streaming.landing import StreamStore, start_entry_stream, start_landing_stream, start_two_sided_stream
from tests.helpers import write_text


def land(root, rel, lines, stamp):
    path = write_text(os.path.join(root, rel), lines)
    os.utime(path, (stamp, stamp))


def test_landing_stream_restart(spark, workdir):
    root = os.path.join(workdir, "landing")
    right = spark.createDataFrame([(0, 0, 2.0), (1, 0, 3.0), (1, 1, 1.0)], "i bigint, j bigint, v double")
    store_root, ck = os.path.join(workdir, "store"), os.path.join(workdir, "ck")
    # made-up landing files, one with a header and a blank line
    land(root, "inbox/dt=2026-11-01/a.csv", ["0,0,1", "i,j,v", "5,1,2"], 1000)
    land(root, "inbox/dt=2026-11-02/b.csv", ["5,0,1", ""], 2000)
    start_landing_stream(spark, f"{root}/inbox", store_root, ck, right=right, relative_to=root,
                         files_per_batch=1).awaitTermination()
    # a late file for an earlier day, and a copy, land after the first run
    land(root, "inbox/dt=2026-11-01/c.csv", ["7,1,1,note"], 3000)
    land(root, "inbox/dt=2026-11-02/b-copy.csv", ["5,0,1", ""], 4000)
    start_landing_stream(spark, f"{root}/inbox", store_root, ck, right=right, relative_to=root,
                         files_per_batch=1).awaitTermination()
    start_landing_stream(spark, f"{root}/inbox", store_root, ck, right=right, relative_to=root).awaitTermination()
    store = StreamStore(spark, store_root)
    expected = {(0, 0): 2.0, (5, 0): 2.0 * 3.0 + 2.0 + 2.0, (5, 1): 2.0, (7, 0): 3.0, (7, 1): 1.0}
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected
    # folding the deltas into a base changes nothing, also when more files land afterwards
    assert store.compact() is not None
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected
    land(root, "inbox/dt=2026-11-03/d.csv", ["0,0,1"], 5000)
    start_landing_stream(spark, f"{root}/inbox", store_root, ck, right=right, relative_to=root).awaitTermination()
    expected[(0, 0)] += 2.0
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected
    store.compact()
    assert {(r.i, r.j): r.v for r in store.cells().collect()} == expected
    quarantine = sorted(tuple(r) for r in store.quarantine().collect())
    assert quarantine == [("inbox/dt=2026-11-01/a.csv", 2, "i,j,v"),
                          ("inbox/dt=2026-11-02/b-copy.csv", 2, ""),
                          ("inbox/dt=2026-11-02/b.csv", 2, "")]


def test_entry_stream_any_batching(spark, workdir):
    rows = [(i % 17, i % 5, float(i % 7) - 3.0) for i in range(400)]
    left = spark.createDataFrame(rows, "i bigint, j bigint, v double")
    right = spark.createDataFrame([(k, j, 0.5 * (k + j)) for k in range(5) for j in range(3)], "i bigint, j bigint, v double")
    expected = {(r.i, r.j): r.v for r in matmul(left, right).collect()}
    for files, per_batch in [(1, 1), (7, 2), (12, 1)]:
        folder = os.path.join(workdir, f"appends-{files}")
        left.repartition(files).write.parquet(folder)
        store_root = os.path.join(workdir, f"store-{files}")
        start_entry_stream(spark, folder, right, store_root, os.path.join(workdir, f"ck-{files}"),
                           files_per_batch=per_batch).awaitTermination()
        got = {(r.i, r.j): r.v for r in StreamStore(spark, store_root).cells().collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) <= 1e-9 for k in got)


def test_files_landing_for_both_operands(spark, workdir):
    root, store_root, ck = (os.path.join(workdir, name) for name in ("landing", "store", "ck"))
    right = spark.createDataFrame([(0, 0, 2.0), (1, 0, 3.0), (None, 0, 1.0)], "i bigint, j bigint, v double")

    def run(files_per_batch):
        start_two_sided_stream(spark, root, "right", store_root, ck, right, files_per_batch=files_per_batch).awaitTermination()
        return {(r.i, r.j): r.v for r in StreamStore(spark, store_root).cells().collect()}

    # made-up landing files: (row, column, value) entries, some invalid
    land(root, "right/a.csv", ["1,5,10", "x"], 1000)
    land(root, "left/a.csv", ["7,0,1", "7,1,1"], 2000)
    assert run(1) == {(7, 0): 5.0, (7, 5): 10.0}
    land(root, "right/b.csv", ["0,0,1", "0,6,1"], 3000)
    land(root, "left/b.csv", ["8,0,1", "i,j,v"], 4000)
    expected = {(7, 0): 6.0, (7, 5): 10.0, (7, 6): 1.0, (8, 0): 3.0, (8, 6): 1.0}
    assert run(2) == expected and run(2) == expected
    land(root, "right/b-copy.csv", ["0,0,1", "0,6,1"], 5000)
    assert run(1) == {(7, 0): 7.0, (7, 5): 10.0, (7, 6): 2.0, (8, 0): 4.0, (8, 6): 2.0}
    invalid = sorted(tuple(r) for r in StreamStore(spark, store_root).quarantine().collect())
    assert invalid == [("left/b.csv", 2, "i,j,v"), ("right/a.csv", 2, "x")]


def test_many_small_files_land_in_one_batch(spark, workdir):
    root = os.path.join(workdir, "landing")
    right = spark.createDataFrame([(0, 0, 2.0)], "i bigint, j bigint, v double")
    # made-up landing files, the last line of each invalid
    for k in range(40):
        land(root, f"left/{k}.csv", [f"{k},0,1", "i,j,v"], 1000 + k)
    starts = {"one": lambda *a: start_landing_stream(spark, f"{root}/left", *a, right=right),
              "two": lambda *a: start_two_sided_stream(spark, root, "right", *a, right)}
    for name, start in starts.items():
        store_root = os.path.join(workdir, name)
        start(store_root, os.path.join(workdir, f"{name}-ck")).awaitTermination()
        store = StreamStore(spark, store_root)
        assert {(r.i, r.j): r.v for r in store.cells().collect()} == {(k, 0): 2.0 for k in range(40)}
        assert store.quarantine().count() == 40
        assert os.listdir(store.deltas) == ["batch=0"]
