"""Each operator against plain Python on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparsely.llm import decontamination, fingerprints, languages, licences, mixing, quality, quotations, sharding, urls

DOCS = "doc_id long, text string, lang string, source string, size string"
ODD = [(900, None, None, None, "x"), (901, "", None, "s", None), (902, " \n ", "en", None, None), (903, "1234 !!", None, "s", "y")]


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def words(k, n):
    return " ".join(f"w{(k * 7919 + j * 104729) % 9973}" for j in range(n))


def test_mix_reaches_targets(spark):
    rows = [(k, words(k, 1 + k * 37 % 90), None, "abc"[k % 3] if k % 7 else None, None) for k in range(400)]
    docs = docs_of(spark, rows + ODD + rows[:1])
    mix = mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2)
    got = mix.collect()
    assert len(got) == 405 and {r.copies for r in got} == {0, 1, 2}
    for source in [*"abc", None]:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 90
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r.size for r in got)) < 1e-3
    assert sorted(map(str, got)) == sorted(map(str, mix.collect()))
    assert mixing.repeated(docs).columns == docs.columns
    assert mixing.mixed(docs_of(spark, [])).collect() == []


def test_mix_leaves_other_columns_alone(spark):
    names = ["length", "p", "cut", "last", "remaining", "certain", "rank", "draw", "row", "key", "number", "at", "part", "_key", "size", "copies"]
    columns = [f"'{name} ' || doc_id as `{name}`" for name in names]
    docs = docs_of(spark, [(k % 50, words(k % 50, 9), None, "ab"[k % 2], None) for k in range(80)]).selectExpr("doc_id", "source", "text", *columns)
    mix, copies = mixing.mixed(docs, share=0.7), mixing.repeated(docs, share=0.7)
    assert mix.count() == 80 and set(mix.columns) == {*docs.columns, "source_size", "target"} and copies.columns == docs.columns
    assert all(r[name] == f"{name} {r.doc_id}" for r in mix.collect() for name in names if name not in ("size", "copies"))
    assert all(r[name] == f"{name} {r.doc_id}" for r in copies.collect() for name in names)


@pytest.mark.parametrize("tasks", [1, 7])
def test_equal_rows_are_drawn_one_by_one(spark, tasks):
    docs = docs_of(spark, [(1, words(1, 100), None, "a", None)] * 200 + [(2, words(2, 100), None, "a", None)] * 3).repartition(tasks)
    got = [(r.doc_id, r.copies) for r in mixing.mixed(docs, share=0.7).collect()]
    assert len(got) == 203 and abs(sum(n for _, n in got) - 0.7 * 203) <= 1
    assert sorted(got) == sorted((r.doc_id, r.copies) for r in mixing.mixed(docs.repartition(3), share=0.7).collect())


def test_fingerprints_follow_edits_and_order(spark):
    text = words(1, 400)
    turned = " ".join(reversed(text.split()))
    rows = [(5, text), (7, text), (9, turned), (9, "tie"), (11, None), (12, ""), (13, "one"), (14, words(3, 300)), (-4, "first of all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprints.compared_with_edits(docs).collect()
    plain = sorted((k, t or "") for k, t in rows)
    want = []
    for k, (key, t) in enumerate(plain):
        q = len(t) // 4
        want.append((key, len(t), hashlib.sha256((t[: len(t) - q] + plain[(k + 1) % len(plain)][1][:q]).encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    by_id = {(r.doc_id, r.n_chars): r for r in got}
    assert by_id[5, len(text)].fingerprint == by_id[7, len(text)].fingerprint != by_id[9, len(text)].fingerprint
    assert by_id[5, len(text)].near_next == 1.0 and by_id[7, len(text)].near_next < 0.5
    assert 0.5 < by_id[14, len(words(3, 300))].near_edited < 0.95
    assert fingerprints.compared_with_edits(docs.where("doc_id > 99")).collect() == []


def test_texts_without_spaces_have_likenesses(spark):
    draw = random.Random(4)
    long = ["".join(draw.choice(letters) for _ in range(600)) for letters in ("abcdefghijklmnop", "".join(map(chr, range(0x4E00, 0x4F00))))]
    docs = spark.createDataFrame([*enumerate(long), (2, "some other text")], "doc_id long, text string")
    got = sorted(fingerprints.compared_with_edits(docs).collect())
    assert all(0.5 < r.near_edited < 1 and r.near_next < 0.2 for r in got[:2])


def test_far_ids_leave_runs_as_they_are(spark):
    ids = [*range(5000), *(2**40 + k * 2**30 for k in range(40))]
    far = [None, 2**63 - 1, -(2**62)]
    table = lambda ids: spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    order = lambda k: -(2**63) if k is None else k
    for all_ids in (ids, ids + far):
        want = sorted(all_ids, key=order)
        got = {r.doc_id: r.next.text for r in fingerprints.followed(table(all_ids), ["text"], rows_each=100).collect()}
        assert got == {a: f"text {b}" for a, b in zip(want, want[1:] + want[:1])}
        cells, _ = fingerprints._cells(table(all_ids).withColumn("_id", F.coalesce("doc_id", F.lit(-(2**63)))), 100)
        assert cells.agg(F.max("rows")).first()[0] <= 100


def test_scattered_ids_share_wide_cells(spark):
    docs = spark.range(60_000).select(F.xxhash64("id").alias("_id"))
    cells, _ = fingerprints._cells(docs, 100)
    assert cells.count() <= 16_000 and cells.agg(F.sum("rows"), F.max("rows") < 600).first() == (60_000, True)


def test_benchmark_passages_are_found_exactly(spark):
    item, short = words(5, 30), "tiny item here"
    rows = [
        (1, words(1, 50) + " " + item.upper() + ". " + words(2, 50)),
        (2, words(1, 900) + " " + item),
        (3, "A Tiny, item-here tiny item here"),
        (4, " ".join(item.split()[:12])),
        (5, None),
        (6, "... !"),
    ]
    changed = item.split()
    changed[6] = "other"
    rows.append((7, " ".join(changed[:13])))
    items = spark.createDataFrame([(10, item), (9, item), (3, short), (4, None), (5, "")], "item_id int, text string")
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].contaminated) == (130, 30, 2, True)
    assert got[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (got[2].n_hit, got[2].contaminated) == (30, False)
    assert (got[3].n_words, got[3].n_hit) == (7, 6)
    assert [(got[k].n_words, got[k].n_hit) for k in (4, 5, 6)] == [(12, 0), (0, 0), (0, 0)]
    assert (got[7].n_hit, got[7].n_near_items) == (0, 2)
    assert decontamination.contamination(docs, items).count() == 8
    assert {r.doc_id for r in decontamination.without_benchmark_text(docs, items).collect()} == {2, 4, 5, 6, 7}
    assert decontamination.without_benchmark_text(docs, items.where("item_id = 0")).count() == 8


def test_changed_passages_are_near_matches(spark):
    item = words(5, 34).split()
    end, middle = item[-13:], item[7:20]
    end[4] = "other"
    draw = random.Random(3)
    texts = [end, middle[:6] + ["four", "words", "put", "in"] + middle[6:], item[:5], item[-12:] + ["x"] * 9, ["y"] * 9]
    texts += [[draw.choice("abcdefghijklmnopq") for _ in range(40)] for _ in range(60)]
    items = [item, *([draw.choice("abcdefghijklmnopq") for _ in range(n)] for n in (20, 16, 9, 5))]

    def near(text, item):
        n = min(13, len(item))
        close = lambda word, at: word in text[max(0, at - 3) : max(0, at + 4)]
        begins = range(-n - 3, len(text) + 3)
        return any(sum(close(w, b + o) for o, w in enumerate(item[s : s + n])) >= 0.8 * n for s in range(len(item) - n + 1) for b in begins)

    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id int, text string")
    got = {r.doc_id: r.n_near_items for r in decontamination.contamination(docs.coalesce(1), table).collect()}
    assert got == {k: sum(near(t, i) for i in items) for k, t in enumerate(texts)}
    assert [got[k] for k in range(5)] == [1, 1, 0, 1, 0]


def test_languages_are_told_apart_on_unseen_texts(spark):
    speech = {
        "en": "the house with a garden and the weather that they thought would be nice for walking",
        "de": "das haus mit einem garten und das wetter von dem sie dachten es sei schön zum wandern",
        "fr": "la maison avec un jardin et le temps qui leur semblait être agréable pour marcher",
        "es": "la casa con un jardín y el tiempo que les parecía ser agradable para caminar mucho",
    }
    pick = lambda lang, k: " ".join(speech[lang].split()[j] for j in ((k * 5 + i * (1 + k % 4)) % 15 for i in range(9)))
    docs = docs_of(spark, [(k, pick(lang, k), lang, None, None) for lang in speech for k in range(40)])
    model = languages.train(docs.where("doc_id < 25"))
    found = languages.identified(docs.where("doc_id >= 25").unionByName(docs_of(spark, ODD)), model).collect()
    right = [r.lang == r.lang_pred for r in found if r.doc_id < 900]
    assert sum(right) >= 0.9 * len(right) and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert languages.train(docs.where("lang = 'xx'")) is None


def test_curve_visits_neighbours():
    for n in (2, 3):
        cells = sorted(product(range(16), repeat=n), key=sharding.curve_index)
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


@pytest.mark.parametrize("n", [0, 5, 333])
def test_shards_are_even_and_gapless(spark, n):
    rows = docs_of(spark, [(k % 300, words(k, k % 50), ["en", None][k % 2], f"s{k % 9}", None) for k in range(n)])
    got = sharding.sharded(rows, sharding.document_dimensions()).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in {r.shard for r in got}}
    assert len(got) == n and all(v == list(range(len(v))) for v in slots.values())
    assert not got or max(map(len, slots.values())) - (min(map(len, slots.values())) if n > 15 else 0) <= 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/en/1", "block"), ("example.org/en/", "allow")], "rule string, verdict string")
    cases = {
        "https://a.Example.ORG/en/12?q#f": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "x://example.org/en/2": ("example.org", "/en/2", "example.org/en/", "allow"),
        "x://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "x://org#/": ("org", "", None, "allow"),
        "no host/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*cases, None])], "page_id long, url string")
    got = sorted(urls.judged(pages, rules).collect())
    assert [tuple(r)[1:] for r in got] == [*cases.values(), cases[None]]
    assert urls.judged(pages, rules.where("rule = ''")).where("rule is not null").count() == 0


def test_very_long_hosts_are_judged_like_others(spark):
    rules = spark.createDataFrame([("org/", "block"), ("b.org/x", "allow")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "x://" + "a." * 20_000 + "b.org/x"), (2, "x://" + "a." * 20_000 + "org/x"), (3, "x://org./")], "page_id long, url string")
    assert sorted((r.page_id, r.rule, r.verdict) for r in urls.judged(pages, rules).collect()) == [(1, "b.org/x", "allow"), (2, "org/", "block"), (3, None, "allow")]


def test_resampling_prefers_wanted_texts(spark):
    good, bad = "a calm text about rivers and lakes ", "buy cheap pills now !!! $$$ "
    rows = [(k, (good if k % 2 else bad) * 5 + words(k, 5), k % 2 == 1 if k < 100 else None) for k in range(300)] + [(300, None, None), (301, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    kept = quality.resampled(docs, 0.5).collect()
    assert len(kept) == 151 and sum(r.doc_id % 2 for r in kept) >= 148
    assert quality.resampled(docs.where("doc_id < 0"), 0.5).collect() == []


@pytest.mark.parametrize("slice_bits", [28, 16])
def test_ratios_are_close_to_exact_ones(spark, slice_bits):
    """Steps and shared cells move a text's ratio by less than a twentieth of what lies between the texts."""
    texts = [(k, " ".join(f"w{(k * 7919 + j * j * 31) % 60013}" for j in range(400)), k % 3 == 0) for k in range(400)]
    rows = texts + texts[:2] + [(None, "w1 w2", None), (900, None, True)]
    grams = lambda text: (w := (text or "").split()) + [*zip(w, w[1:])]
    raw, target = Counter(), Counter()
    for _, text, wanted in rows:
        raw.update(grams(text))
        target.update(grams(text) if wanted else [])
    share = target.total() / raw.total()
    ratio = lambda text: sum(math.log((target[g] + 3) / (raw[g] * share + 3)) for g in grams(text))
    got = quality.log_ratios(spark.createDataFrame(rows, "doc_id long, text string, wanted boolean"), slice_bits=slice_bits).select("doc_id", "log_ratio").collect()
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0] is None, p[0]))
    want = order((k, ratio(text)) for k, text, _ in rows)
    assert [k for k, _ in order(got)] == [k for k, _ in want]
    spread = max(r for _, r in want) - min(r for _, r in want)
    assert [r for _, r in order(got)] == pytest.approx([r for _, r in want], abs=spread / 20)


def test_resampling_without_ids(spark):
    docs = spark.createDataFrame([(None, f"some text {k // 2}", k % 2 == 0) for k in range(40)], "doc_id long, text string, wanted boolean")
    kept = quality.resampled(docs, 0.5)
    assert kept.count() == 20 and kept.where("doc_id is not null").isEmpty()


def test_quotes_link_messages(spark):
    rows = [
        (1, 1, "Shall we meet on Monday?\nBring the plans."),
        (2, 2, "> Shall we meet  on monday\n> Bring the plans.\nYes, gladly."),
        (3, 3, ">> Shall we meet on Monday?\n>> Bring the plans.\n> Yes, gladly.\nSee you then."),
        (4, 4, "> never sent\nA new matter"),
        (5, 5, None),
        (6, None, "no time"),
        (7, 7, ""),
    ]
    got = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert [(got[k].conversation_id, got[k].depth, got[k].reply_to) for k in range(1, 8)] == [
        (1, 0, None), (1, 1, 1), (1, 2, 2), (4, 0, None), (5, 0, None), (6, 0, None), (7, 0, None)
    ]
    assert got[3].body == "See you then."


def test_licences_come_from_notices_or_folders(spark):
    files = [
        ("a/LICENSE", "MIT License\nReleased under the MIT License."),
        ("a/b/x.py", "print()"),
        ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\nprint()"),
        ("c/z.py", "no word of it"),
        ("c/w.py", None),
        (None, "text"),
    ]
    got = licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.found_in) for r in got} == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/x.py": ("MIT", "a"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "c/z.py": (None, None),
        "c/w.py": (None, None),
        None: (None, None),
    }


def test_wrapped_headers_and_whole_licence_files(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    marked = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n"))
    full = dict(licences.known_notices())
    files = [("a/x.py", marked(gpl, "#") + "\n\nprint()", "GPL-3.0"), ("a/y.py", marked(gpl.replace("version 3", "version 2"), "#"), "GPL-2.0")]
    files += [("a/z.c", "/*\n" + marked(mpl, " *") + "\n */\nint x;", "MPL-2.0")]
    files += [("a/b.py", marked(full["BSD-2-Clause"], "#") + "\nprint()", "BSD-2-Clause")]
    whole = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MIT", "MPL-2.0"]
    files += [(f"{k}/LICENSE", "Copyright (c) 2020 A. Person\n\n" + full[k], k) for k in whole]
    own = "All rights in the software are held by its makers. No licence is given to use, copy or sell it to any person. " * 20
    files += [("own/LICENSE", own, None), ("own/x.py", "print()", None)]
    got = licences.file_licences(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.licence for r in got} == {path: licence for path, _, licence in files}
