"""Merkle manifests, shared lines and whitening against plain Python, with odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparsely.llm import jobs, lines, manifest, whitening

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, arity):
    """The root, and for each leaf what stands before and after it on the way up."""
    level, paths, below = list(leaves), [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(a, min(a + arity, len(level))) for a in range(0, len(level), arity)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(level[run[0] : k]), "".join(level[k + 1 : run[-1] + 1])))
        level, below = [digest(*(level[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("arity", [2, 3, 5])
@pytest.mark.parametrize("few", [0, 20_000])
def test_manifest(spark, arity, few, monkeypatch):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", few)
    trees = {None: [5, 1, 1, None], "": [3], "a": list(range(23)), "é": [2, 9], "b": [1, 2, 3, 4]}
    rows = [(source, key, digest(str(source), str(key)), "kept") for source, keys in trees.items() for key in keys]
    got = manifest.manifest(spark.createDataFrame(rows, "tree string, place long, leaf string, path string"), "tree", "place", "leaf", arity)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([digest(str(s), str(k)) for k in sorted(trees[s], key=lambda k: (k is not None, k))], arity) for s in names}
    root, tops = tree([built[s][0] for s in names], arity)
    expected = Counter()
    for s, top in zip(names, tops):
        for k, path in zip(sorted(trees[s], key=lambda k: (k is not None, k)), built[s][1]):
            expected[s, k, built[s][0], root, digest(*(b + a for b, a in path + top)), root] += 1
    proof, fold = manifest.proof_digest(F.col("path")), manifest.folded(F.col("leaf"), F.col("path"))
    assert Counter(map(tuple, got.select("tree", "place", "subroot", "root", proof, fold).collect())) == expected


def test_manifest_notices_every_change(spark, workdir):
    rows = [(k, "one\ntwo" if k % 3 else "same", "s", None, 7) for k in range(40)] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r.verified for r in jobs.document_manifest(spark, workdir).collect()}
    damaged = {r.doc_id for r in spark.range(40).select(F.col("id").alias("doc_id")).where("crc32(string(doc_id)) % 2 = 0").collect()}
    assert got == {k: not (k in damaged and k is not None and k % 3) for k in [*range(40), None]}
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest.manifest(empty, "source", "doc_id", "leaf").collect() == []


TEXTS = ["Menu\nfirst", " menu \t\nsecond\n", "MENU", "x\n\n\nmenu\r\nrare", None, "", "\n", "rare\nÄ menu", "Rare\nmenu\nmenu", "ä\x0bmenu\n" + "long " * 50_000 + "\nmenu", "ä", "first"]


@pytest.mark.parametrize("everywhere", [0, 1, 1 << 22])
@pytest.mark.parametrize("documents", [1, 2, 3])
def test_shared_lines(spark, everywhere, documents):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    found = Counter(k for text in TEXTS for k in {key(line) for line in (text or "").split("\n")} if k)
    expected = Counter()
    for k, text in enumerate(TEXTS):
        every = (text or "").split("\n")
        kept = [line for line in every if found[key(line)] < documents]
        expected["row", k % 2, None if text is None else "\n".join(kept), len(every), len(every) - len(kept)] += 1
    docs = spark.createDataFrame([("row", k % 2, text, 9) for k, text in enumerate(TEXTS)], "row string, key int, text string, n_lines int")
    assert Counter(map(tuple, lines.without_shared_lines(docs, documents, everywhere).collect())) == expected
    assert lines.without_shared_lines(docs.limit(0)).collect() == []


def test_perfect_hash_gives_every_key_its_count():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    counts = np.arange(len(keys)) + 10
    sizes, bits, *arrays = lines.Shard.arrays(keys, counts)
    shard = lines.Shard(sizes, bits, *arrays)
    assert (shard.documents(keys) == counts).all() and not shard.documents(keys + np.uint64(1)).any()
    assert len(bits) < len(keys) and sorted(shard._places(keys)) == list(range(len(keys)))


def test_whitening(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).tolist()
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [None] + [0.0] * 5]
    rows = [(k % 7, v, "x") for k, v in enumerate(vectors + vectors[:200] * 2 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = whitening.whitened(table, components=3).toPandas()
    x = np.floor(256 * np.array(vectors))
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 3 * 700 and set(got.n) == {300} and got.identity_error.max() < 1e-12
    for k in range(3):
        mine = got[got.component == k + 1]
        whole = np.concatenate([x, x[:200], x[:200]])
        expected = (whole - x.mean(axis=0)) @ parts[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(np.sort(mine.whitened) - np.sort(sign * expected)).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(mine.explained, values[-1 - k] / values.sum())
        deviations = ((300 * whole - x.sum(axis=0)) ** 2).sum(axis=1)
        assert sorted(map(int, mine.deviation)) == sorted(map(int, deviations))
    equal = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert whitening.whitened(equal).collect() == [] and whitening.whitened(table.limit(0)).collect() == []


def test_close_eigenvalues_have_right_angles():
    base, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((30, 30)))
    values = np.array([5.0, 5.0, 5.0 - 1e-13, 4.999, *np.linspace(1, 0, 26)])
    matrix = (base * values) @ base.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
