"""Source mixing, whitening and the prefix trie on small rows made up for the test, against plain versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableaudit.llm import jobs, prefix_trie as trie, source_mix, whitening


def _mix(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"total": F.lit(1), "place": F.lit("clash")})
    weights = spark.createDataFrame(weights, "source string, weight double")
    return [r.asDict() for r in source_mix.mix_sources(docs, weights, **options).collect()]


def test_mix_meets_every_budget(spark):
    rng = random.Random(3)
    rows = [(i, "w " * min(2_000, int(rng.paretovariate(0.8))), rng.choice(["a", "b", "c", None])) for i in range(3_000)]
    rows += [(None, None, "a"), (None, "x y z", None), (7, "", "b"), (7, "", "b"), (8, " \x0b\t", "c")]
    found = _mix(spark, rows, [("a", 3.0), ("b", 1.0), ("c", 2.0), (None, 20.0)], share=1.5)
    assert len(found) == len(rows)
    by_source = defaultdict(list)
    for r in found:
        by_source[r["source"]].append(r)
    targets = 0
    for source, rs in by_source.items():
        size, target = sum(r["size"] for r in rs), rs[0]["target"]
        assert {r["source_size"] for r in rs} == {size} and {r["target"] for r in rs} == {target}
        assert all(r["taken"] == r["repeats"] * r["size"] and 0 <= r["repeats"] <= 2 for r in rs)
        assert abs(sum(r["taken"] for r in rs) - target) <= 1 and target <= 2 * size
        targets += target
    assert by_source[None][0]["target"] == 2 * by_source[None][0]["source_size"]
    assert by_source["a"][0]["target"] == pytest.approx(3 * by_source["b"][0]["target"])
    assert targets == pytest.approx(1.5 * sum(r["size"] for r in found))
    key = lambda r: (str(r["doc_id"]), r["size"], r["taken"], str(r["source"]))
    again = _mix(spark, rows[::-1], [("a", 3.0), ("b", 1.0), ("c", 2.0), (None, 20.0)], share=1.5)
    assert sorted(map(key, again)) == sorted(map(key, found))


def test_mix_of_nothing_is_empty(spark):
    assert _mix(spark, [], [("a", 1.0)]) == []
    assert [r["taken"] for r in _mix(spark, [(1, None, "a"), (2, "", "a")], [("a", 1.0)])] == [0, 0]


def test_weights_are_dealt_in_code_point_order_with_null_last(spark):
    docs = spark.createDataFrame([(s,) for s in ("b", None, "é", "B", "b", "z")], "source string")
    found = dict(source_mix.cyclic_weights(docs, [3, 1, 2]).collect())
    assert found == {"B": 3.0, "b": 1.0, "z": 2.0, "é": 3.0, None: 1.0}


def test_budget_is_the_best_subset_sum():
    rng = random.Random(5)
    for _ in range(200):
        lengths = np.array(rng.sample(range(2, 30), rng.randrange(1, 6)))
        counts = np.array([rng.randrange(1, 5) for _ in lengths])
        budget = rng.randrange(0, int(lengths @ counts) + 1)
        take = source_mix.fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all() and lengths @ take <= budget
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        assert lengths @ take == max(s for s in sums if s <= budget)


@pytest.mark.parametrize("share", [0.2, 0.5, 0.7, 0.99])
def test_budget_is_met_beside_a_very_long_document(share):
    rng = random.Random(6)
    lengths = np.array([2_000_000, 900_000, *range(1, 400)])
    counts = np.array([1, 1, *(rng.randrange(1, 90) for _ in range(399))])
    budget = int(lengths @ counts * share)
    take = source_mix.fit_budget(lengths, counts, budget)
    assert lengths @ take == budget and (0 <= take).all() and (take <= counts).all()


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit(1)).withColumn("n", F.lit("clash"))


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(1, 3, 12)).astype("float32").tolist()
    vectors += vectors[:1] * 50
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11]
    found = whitening.whiten(_vectors(spark, list(enumerate(vectors + odd)))).toPandas()
    x = np.floor(np.array(vectors, dtype=float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    assert sorted(zip(found.vec_id, found.component)) == [(i, k) for i in range(450) for k in (1, 2, 3, 4)]
    assert set(found.n) == {len(fit)} and found.identity_error.max() < 1e-12
    got = found.sort_values(["vec_id", "component"])
    assert got.deviation.tolist() == np.repeat(((len(fit) * x - fit.sum(0)) ** 2).sum(1), 4).tolist()
    scores, want = got.whitened.to_numpy().reshape(-1, 4), (x - fit.mean(0)) @ parts / np.sqrt(values)
    assert np.allclose(scores * np.sign((scores * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got.explained[:4], values / np.trace(np.cov(fit.T, bias=True)), rtol=1e-12)


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1), ([[1.0], [2.0], [4.0]], 1),
    ([[3e38, 1.0], [-3e38, 2.0], [0.0, 5.0]], 1)])
def test_whitening_leaves_out_components_without_variance(spark, vectors, components):
    found = whitening.whiten(_vectors(spark, list(enumerate(vectors)))).toPandas()
    assert len(found) == components * len(vectors)
    assert np.isfinite(found.whitened.to_numpy(dtype=float)).all()


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    values = np.concatenate([[5.0, 5.0, 4.999, 4.998, 4.997], np.linspace(4.9, 0, 195)])
    found, pairs = whitening.leading_eigenpairs(lambda v: basis @ (values[:, None] * (basis.T @ v)), 200, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(pairs.T @ pairs, np.eye(4), atol=1e-12)


def _turns(spark, conversations):
    rows = [(c, at, role, text) for c, turns in conversations for at, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit(1))


def _plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, inside in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(inside) - 1) * (len(path[-1][1]) if path else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if p in ends else "")
                  for p, m in members.items())


@pytest.mark.parametrize("seed, shared, longest", [(1, 2, 6), (2, 4, 4), (3, 1, 40)])
def test_trie_equals_a_plain_one(spark, monkeypatch, seed, shared, longest):
    monkeypatch.setattr(trie, "PIECE_IDS", 7)  # so that the copies' ids meet in several pieces
    rng = random.Random(seed)
    # Turns made up for the test: few different ones, so that many beginnings are shared.
    turns = [("user", "a" * k) for k in range(shared)] + [("assistant", "Grüße 🙂")]
    conversations = [(i, [rng.choice(turns) for _ in range(rng.randrange(1, longest))]) for i in range(600)]
    conversations += [(1_000 + i, conversations[0][1]) for i in range(300)]
    ordered = trie.ordered_turns(_turns(spark, conversations))
    found = trie.prefix_trie(ordered).join(trie.ending_digests(ordered), "first_end", "left").fillna({"parent_conv_id": -1, "ends_sha256": ""})
    got = found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert sorted(map(tuple, got)) == _plain_trie(conversations)


def test_turns_are_ordered_by_number_then_role_and_text(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (1, 2, "bot", "z"), (None, 1, "user", "x")]
    keys = trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    texts = spark.createDataFrame([(i, r, t) for i, (r, t) in enumerate([("", ""), ("bot", "z"), ("user", "a"), ("user", "a"), ("user", "b")])],
                                  "i int, role string, text string")
    assert [r["keys"] for r in keys] == [[r["k"] for r in texts.select("i", trie.turn_key().alias("k")).orderBy("i").collect()]]


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, keys array<string>")
    assert trie.prefix_trie(none).count() == 0 and trie.ending_digests(none).count() == 0
    empty = spark.createDataFrame([(3, []), (2, [])], none.schema)
    assert [tuple(r) for r in trie.prefix_trie(empty).collect()] == [(2, 0, None, 2, 0, 1, 0, 2)]


def test_jobs_return_every_row(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").count()
    mixed = jobs.mixed_sources(spark, odd)
    assert mixed.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"] and mixed.count() == docs
    white = jobs.whitened_vectors(spark, odd)
    assert white.count() == 4 * spark.read.parquet(f"{odd}/embeddings.parquet").filter("embedding is not null").count()
