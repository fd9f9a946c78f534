"""Tables staged in a scratch block go with it; those kept stay readable."""

from __future__ import annotations

from pathlib import Path

import pytest

from sparsely.llm.tables import scratch, staged


def folder(table):
    return Path(table.inputFiles()[0].removeprefix("file://")).parent


def test_only_kept_tables_outlive_their_block(spark):
    with scratch(spark) as outer:
        with scratch(spark) as inner:
            first = folder(staged(spark.range(3), "first"))
            second = inner(spark.range(4), "second")
            assert first.exists()
        assert not first.exists()
        assert second.count() == 4
        third = outer(second, "third")
        place = folder(second)
    assert not place.exists()
    assert third.count() == 4


def test_an_error_leaves_everything(spark):
    with pytest.raises(ValueError):
        with scratch(spark):
            table = staged(spark.range(3), "first")
            raise ValueError
    assert table.count() == 3
