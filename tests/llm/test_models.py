"""Clusters, text likelihoods and spelling variants against brute force on small tables with odd rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import clusters, markov, spelling


# --- Clusters of vectors ------------------------------------------------------

def kmeans(vectors, k, rounds, scale):
    """(assignments, centroids) in Python's own integers."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    places = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places)) for i, v in whole.items()}

    for _ in range(rounds):
        found = assign()
        for c in range(len(places)):
            own = [whole[i] for i, (_, nearest) in found.items() if nearest == c]
            if own:
                places[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), places


@pytest.mark.parametrize("size", [1.0, 1e6, 1e9])
def test_clusters_equal_brute_force(spark, size):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=5).round(1) * size).tolist() if i % 3 else [0.5 * size] * 5) for i in range(90)]
    odd = [(200, None), (201, [1.0] * 4), (202, [None] * 5), (203, [float("inf")] * 5), (204, [float("nan")] * 5)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    members, centroids = clusters.cluster_vectors(rows, n_clusters=7, dimensions=5)
    expected, places = kmeans(vectors, 7, 3, 64)
    assert {r.vec_id: (r.distance, r.cluster) for r in members.collect()} == {
        i: (d if d < 2**63 else None, c) for i, (d, c) in expected.items()}
    found = centroids.orderBy("cluster").collect()
    assert [r.centroid for r in found] == places
    assert {int(r.inertia) for r in found} == {sum(d for d, _ in expected.values())}


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(None, [3.0]), (1, [0.0]), (1, [0.0])], "vec_id long, embedding array<double>")
    members, centroids = clusters.cluster_vectors(rows, dimensions=1)
    assert sorted((r.vec_id or 0, r.distance) for r in members.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.count() == 3
    assert clusters.cluster_vectors(rows.limit(0), dimensions=1).members.count() == 0


# --- Likelihood of texts -------------------------------------------------------------

def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in words] + [""]


# Made-up prose; the words exist only here.
PROSE = [None, "", " \t\n ", "Marlo venti SUNA korrim", "É é marlo venti dast  elo.", "tibran " * 300, "suna venti " * 40,
         "korrim dast suna elo. " * 30, "new words only", "marlo venti suna korrim"]


@pytest.mark.parametrize("own, known", [(3, 5), (100, 100), (2, 2)])
def test_word_frequencies_equal_brute_force(spark, own, known):
    rows = [(i % 9 if i else None, i in (3, 8), text, "x") for i, text in enumerate(PROSE)]
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string, word string")
    found = markov.score_texts(docs, states=2, rounds=2, own_words=own, known_words=known).collect()
    counts = Counter(w for _, held, text, _ in rows if not held for w in tokens(text))
    total = sum(counts.values())
    expected = [(i, held, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                 sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t))) for i, held, t, _ in rows]
    assert len(found) == len(rows)
    assert {r.train_tokens for r in found} == {total}
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == sorted(
        (i or -1, n, k, round(b, 6)) for i, _, n, k, _, b in expected)
    assert all(r.score < 0 for r in found)


def brute_force_probability(model, symbols):
    """Sum over all chains of states."""
    total = 0.0
    for chain in np.ndindex(*[len(model.start)] * len(symbols)):
        p = model.start[chain[0]] * model.emit[symbols[0], chain[0]]
        for a, b, s in zip(chain, chain[1:], symbols[1:]):
            p *= model.step[a, b] * model.emit[s, b]
        total += p
    return total


def test_forward_recursion_sums_over_all_chains():
    model = markov.first_model(np.array([0.3, 0.2, 0.5]), 3, 4)
    texts = [[2, 0, 2, 2, 1], [1], [0, 0, 1], [2, 1]]
    found = model.log10_likelihoods(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert np.allclose(found, [math.log10(brute_force_probability(model, t)) for t in texts])


def test_training_raises_the_likelihood_each_round():
    rng = np.random.default_rng(6)
    texts = [np.append(rng.integers(2, 7, n) + 5 * (i % 2), 1) for i, n in enumerate(rng.integers(0, 200, 80))]
    symbols, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    frequencies = (np.bincount(symbols, minlength=12) + 1) / (len(symbols) + 12)
    model, before = markov.first_model(frequencies, 4, 1), -np.inf
    for _ in range(6):
        counts = model.expected_counts(symbols, lengths)
        assert np.isclose(counts[:12].sum(), len(symbols), rtol=1e-4)
        assert np.allclose(counts[:12].sum(1), np.bincount(symbols, minlength=12), rtol=1e-3)
        now = model.log10_likelihoods(symbols, lengths).sum()
        assert now > before
        model, before = markov.fitted_model(counts, frequencies), now
    assert now > 1.2 * np.log10(frequencies[symbols]).sum()


def test_likelihood_beats_word_frequencies_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 5 == 0)
    held, known = [markov.score_texts(docs).groupBy("held_out").agg(F.sum("score") - F.sum("base_score"))
                   .where("held_out" if x else "NOT held_out").first()[1] for x in (True, False)]
    assert held > 0 and known > 0


def test_likelihood_without_training_texts(spark):
    docs = spark.createDataFrame([(1, None, "a b")], "doc_id long, held_out boolean, text string")
    row = markov.score_texts(docs).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.score < 0
    assert markov.score_texts(docs.limit(0)).count() == 0


# --- Spelling variants -----------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("blocks", [7, 4_000_000])
def test_variants_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "_BLOCKS_AT_ONCE", blocks)
    rng = np.random.default_rng(8)
    texts = [None, "", "1234", "Übermut übermut ÜBERMUT " * 3, "aaaaaaa aaaaaaaa " * 2, "abcdefgh" * 900 + " " + "abcdefgh" * 900]
    for word, n in (("kalendar", 400), ("kalendr", 30), ("kalndr", 9), ("kalendra", 3), ("kalenda", 40), ("Calendar", 4)):
        texts.append(f"{word}, " * n)
    for _ in range(300):
        word = list("marlovent")
        for at in rng.integers(0, 9, 2):
            word[at] = "abé"[rng.integers(3)]
        texts.append("-".join(["".join(word)] * int(rng.integers(1, 40))))
    counts = Counter()
    for text in texts:
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = sorted((-counts[x], x) for x in counts if one_edit_apart(w, x))
        if near[w] and -near[w][0][0] >= 10 * n:
            form[w] = near[w][0][1]
    found = spelling.group_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    assert len(found) == len(counts) and len(form) > 10
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form.get(r.word), root, counts[r.word], len(near[r.word]), counts.get(form.get(r.word)))


def test_variants_of_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
