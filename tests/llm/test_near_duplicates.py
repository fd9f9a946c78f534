"""The n-gram join finds exactly the groups that comparing all pairs finds."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from sparsely.llm.components import components
from sparsely.llm.jaccard_join import near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id long, text string, source string, name string"


def by_all_pairs(rows, words, percent):
    sets, root = {}, {}
    for key, text in rows:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[key] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        root[key] = key

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {key: (len(sets[key]), find(key)) for key in sets}


def edited(text, changes, draw):
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_are_those_of_all_pairs(spark, words, percent):
    draw = random.Random(words)  # texts made up for the test
    base = [" ".join(f"t{draw.randrange(400)}" for _ in range(n)) for n in (150, 150, 60, 20, 7)]
    texts = [edited(b, draw.randrange(9), draw) for b in base for _ in range(60)] + base * 2
    texts += [None, "", " \n\t", "one", "One", "two words", "a b c d", "x " * 3000, "x " * 2999]
    rows = [(k * 7 - 100, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words, percent).collect()}
    assert got == by_all_pairs(rows, words, percent)


def test_one_of_each_group_stays(spark):
    same = "the same seven words in each text"
    rows = [(1, same, None, "a"), (2, same.upper(), "s", None), (1, same, None, "a"), (3, None, None, None), (4, "", None, ""), (None, same, None, "no id")]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.name or "") for r in kept) == [(0, "no id"), (1, "a"), (3, ""), (4, "")]
    assert one_of_each_group(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_doc_id_with_two_texts(spark):
    a, b = " ".join(f"a{k}" for k in range(40)), " ".join(f"b{k}" for k in range(40))
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (3, b + " more"), (4, b + " and more")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1), (4, 1)]


def test_components_of_a_long_chain(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
