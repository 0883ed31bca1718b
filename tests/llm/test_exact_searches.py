"""Top scores, word runs and manifests against plain computations on small built tables."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import kd_search, merkle_manifest, queries, word_runs


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def scores_by_brute_force(vectors, k, step):
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in vectors.items()}
    return {i: sorted(((-sum(a * b for a, b in zip(v, q, strict=True)), j) for j, v in whole.items()
                       if j != i and len(v) == len(q)))[:k] for i, q in whole.items() if i % step == 0}


def found_scores(rows):
    found = {}
    for row in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(row.query_id, []).append((-row.score, row.vec_id))
    return found


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).tolist() for i in range(900)}
    vectors |= {i: vectors[0] for i in range(1000, 1400)}  # a third of the rows are the same
    vectors |= {2000 + i: [1.5, float(i)] for i in range(4)}  # fewer candidates than asked for
    odd = [(10, None), (20, []), (30, [float("nan")] * 6), (40, [float("inf")] * 6), (50, [None] * 6), (None, [1.0] * 6)]
    rows = [(i, v, 1.0, 1) for i, v in [*vectors.items(), *list(vectors.items())[:50], *((3000 + (i or 0), v) for i, v in odd)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double, shard int")
    found = kd_search.top_scores(table, lambda i: i % 20 == 0, k=7, shard_rows=100, leaf_rows=8, block_rows=16).collect()
    want = scores_by_brute_force(vectors | {3000: [1.0] * 6}, 7, 20)
    assert found_scores(found) == {i: best for i, best in want.items() if best}
    assert kd_search.top_scores(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_top_scores_of_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = {i: (rng.normal(size=3) * 3e5).tolist() for i in range(60)}
    vectors[5] = [1e30, 0.0, 0.0]  # no long holds its scores
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    del vectors[5]
    found = kd_search.top_scores(table, lambda i: i % 20 == 0, k=5, leaf_rows=4).collect()
    assert found_scores(found) == scores_by_brute_force(vectors, 5, 20)


def test_hopeless_boxes_stay_closed():
    rng = np.random.default_rng(7)
    points = np.concatenate([rng.integers(0, 9, (512, 4)), rng.integers(900, 999, (512, 4))])
    tree = kd_search.grow_tree(np.arange(1024), points, 16)
    tree["points"] = np.where(tree["points"] < 9, 10**6, tree["points"])  # would win if their boxes were opened
    row, ids, _ = kd_search.search_tree(tree, np.array([-1]), np.ones((1, 4), int), np.array([-np.inf]), 10)
    assert len(row) == 10 and ids.min() >= 512


def runs_by_brute_force(words, shortest=6, repeats=4):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if end > start and length >= max(shortest, repeats * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(3)
    total = 0
    for _ in range(3000):
        words = rng.integers(rng.choice([1, 2, 3, 6]), size=rng.integers(60)).tolist()
        at, period = rng.integers(len(words) + 1), rng.integers(1, 12)
        words += words[at:at + period] * 5 + rng.integers(2, size=rng.integers(4)).tolist()
        runs = word_runs.find_runs(words)
        assert runs == runs_by_brute_force(words)
        total += len(runs)
    assert total > 1000


def test_runs_of_documents(spark):
    texts = [None, "", " \n", "a b c", "x " + "la " * 9 + "end", "ja nein " * 4 + "ja nein", "a a a a a a b " * 5,
             "one two three " * 100_000, "wörd\x1cx\t" * 6]
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)] + [(4, texts[4], 0, "clash")],
                                 "doc_id long, text string, start int, runs string")
    rows = queries.word_runs_of(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = [(0, 300_000, 3)] if row.doc_id == 7 else runs_by_brute_force(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert tuple(row)[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha(*(f"{s},{n},{p}\n" for s, n, p in runs)),
            sha(" ".join(w.decode() for i, w in enumerate(words) if i not in dropped)))
    assert queries.word_runs_of(docs.limit(0)).count() == 0


def tree_by_hand(nodes, arity):
    """Root and, for each leaf, the siblings before and after it at every level."""
    paths, level = [[] for _ in nodes], [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + arity] for i in range(0, len(level), arity)]
        for run in runs:
            for at, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(x[0] for x in run[:at]), "".join(x[0] for x in run[at + 1:])))
        level = [(sha(*(x[0] for x in run)), [i for x in run for i in x[1]]) for run in runs]
    return level[0][0], paths


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_one_built_by_hand(spark, arity):
    sources = [None, "", "é", "z", "Z"] + ["hot"] * 45
    rows = [(i, f"text {i}\n" * (i % 3) if i % 7 else None, sources[i % 50], None if i % 5 else "en", i, "clash", 1)
            for i in range(130)]
    rows += rows[8:9] * 3  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, root string, "
                                       "size int").repartition(7)
    received = docs.withColumn("received_text", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
                               .otherwise(F.col("text")))
    found = merkle_manifest.manifest(received, arity=arity, received={"text": "received_text"}).select(
        "*", merkle_manifest.folded("received").alias("folded"))

    def leaf(row, text):
        values = (row[0], row[2], row[3], row[4], text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    trees = [(members, *tree_by_hand([leaf(r, r[1]) for r in members], arity)) for members in groups.values()]
    root, upper = tree_by_hand([tree[1] for tree in trees], arity)
    want = []
    for (members, subroot, paths), above in zip(trees, upper, strict=True):
        for row, path in zip(members, paths, strict=True):
            changed = row[0] % 2 == 0 and "\n" in (row[1] or "")
            want.append((row[0], leaf(row, row[1]), subroot, root, path + above, changed))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path], r.folded != r.root) for r in found.collect()]
    assert sorted(got) == sorted(want)


def test_manifests_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "x", "a", "en", 1)], "doc_id long, text string, source string, lang string, n_chars long")
    row = merkle_manifest.manifest(docs).select("*", merkle_manifest.proof_digest().alias("proof")).first()
    assert row.leaf == row.subroot == row.root == row.received and row.path == [] and row.proof == sha("")
    assert merkle_manifest.manifest(docs.limit(0)).count() == 0
