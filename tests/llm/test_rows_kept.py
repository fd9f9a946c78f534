"""Filters of the corpus pipeline drop the rows that deserve it, and no others."""

from __future__ import annotations

import pytest

import corpus_pipeline
from sparsely.llm import decontamination, jaccard_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
#: Made-up sentences of unlike words.
ONE, TWO, THREE = (" ".join(f"{name}{k}" for k in range(40)) for name in ("ant", "bee", "cow"))


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], SCHEMA)


def kept(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in df.collect())


def test_unlike_texts_with_one_id_both_stay(spark):
    docs = table(spark, [(1, ONE), (1, TWO), (2, ONE + " more"), (3, THREE), (3, THREE), (None, ONE)])
    assert kept(jaccard_join.one_of_each_group(docs)) == [(-1, ONE), (1, ONE), (1, TWO), (3, THREE)]


def test_only_the_contaminated_row_of_an_id_goes(spark):
    items = spark.createDataFrame([("a", ONE)], "item_id string, text string")
    docs = table(spark, [(1, ONE), (1, TWO), (None, ONE), (2, None)])
    left = sorted(decontamination.without_benchmark_text(docs, items).collect())
    assert [(r.doc_id, r.text) for r in left] == [(1, TWO), (2, None)]


def test_texts_stay_when_none_is_labelled(spark):
    docs = table(spark, [(1, ONE), (2, "12 34"), (3, None), (4, TWO)])
    assert kept(corpus_pipeline.identify_languages(spark, docs, "")) == [(1, ONE), (4, TWO)]


@pytest.mark.parametrize("families", [2, 3])
def test_large_families_in_one_group_are_not_joined_pair_by_pair(spark, families, monkeypatch):
    """Copies with single words changed, tied by a text that is half of each family's."""
    size, words = 60, [[f"{name}{k}" for k in range(200)] for name in "abc"[:families]]
    rows = [(" ".join(w[:k] + ["changed"] + w[k + 1 :])) for w in words for k in range(0, 3 * size, 3)]
    bridge = " ".join(sum(([*w[:100]] for w in words), []))
    seen = []
    search = jaccard_join._links_by_difference
    monkeypatch.setattr(jaccard_join, "_links_by_difference", lambda apart, percent: seen.append(apart.where("seeks").count()) or search(apart, percent))
    found = jaccard_join.near_duplicate_groups(table(spark, enumerate([*rows, bridge]))).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups == {k: k // size * size for k in range(len(rows) + 1)}
    assert seen[0] <= families * 2
