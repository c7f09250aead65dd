"""Collocations, quality rules and whitening against plain statements of their results, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulstream.llm import collocations, rule_forest, whitening

LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " \n\t", "One. Word", "a" * 4000, "é ▁ \U0001F600\t日本語 x", "a a a a a a", "\n\n a\na\n a\na\r", "x;y,z:w!v?u"]


def phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        parts = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in parts:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def test_wide_rows_are_sent_on_early_in_small_batches():
    tally, rows = collocations.Tally(), 250_000
    key = np.arange(rows, dtype=np.uint64)
    sent = list(collocations._as_rows(tally.add(key, *[key] * 7), ["key", *"abcdefg", "n"]))
    assert sum(map(len, sent)) == rows and not tally.rows
    assert max(map(len, sent)) <= 1 << 15


@pytest.mark.parametrize("hot", [collocations.HOT_PAIR, 12])
def test_collocations_equal_plain_counts(spark, monkeypatch, hot):
    monkeypatch.setattr(collocations, "HOT_PAIR", hot)
    draw = random.Random(5)
    rows = [(t, lang) for t in ODD for lang in ("en", None)] * 3
    for k in range(150):
        text = "".join(draw.choice(["Of ", "the ", "the\t", "old ", "ümlaut ", "ship", ". ", "\n", " "]) for _ in range(60))
        rows.append((text + " once upon a time there was" * (k % 3), draw.choice(["en", "en", "de", None, ""])))
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as a", "2 as words")
    for top in (7, 2000):
        found = collocations.collocations(docs, least=6, top=top)
        assert sorted(map(tuple, found.collect())) == phrases(rows, 6, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def measured(text):
    words, seen, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    again = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(again))


def test_rules_and_anomalies(spark):
    draw = random.Random(2)

    def text(noise):
        made = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(60, 200))]
        return " ".join(word + "#$" * (draw.random() < noise) for word in made)

    # Every tenth document is full of symbols.
    rows = [(k, text(0.8 * (k % 10 == 0)), int(k % 10 != 0)) for k in range(600)] + [(-k, t, None) for k, t in enumerate(ODD, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    forest = rule_forest.fit(docs.where("doc_id % 3 != 0"), "score")
    judged = rule_forest.judge(docs, forest, keep=["doc_id"]).collect()
    texts = {key: t for key, t, _ in rows}
    assert all(tuple(row)[1:6] == measured(texts[row["doc_id"]]) for row in judged) and len(judged) == len(rows)
    for row in judged:
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    held = [row for row in judged if row["doc_id"] > 0 and row["doc_id"] % 3 == 0]
    assert sum(row["kept"] == (row["doc_id"] % 10 != 0) for row in held) > 0.97 * len(held)

    # Without labels of both kinds, only the rules count; the clashing column stays.
    open_end = rule_forest.fit(docs.where("score = 1"), "score")
    assert all(row["kept"] != row["base_failed"] for row in rule_forest.judge(docs.drop("score"), open_end).collect())
    assert len(rule_forest.judge(docs, open_end).columns) == 11
    assert rule_forest.judge(docs.limit(0), rule_forest.fit(docs.limit(0), "score")).count() == 0


def test_leading_eigenpairs_of_dense_matrices():
    for size in (1, 2, 5, 90, 300):
        rows = np.random.default_rng(size).standard_normal((400, size)) * np.linspace(1, 3, size)
        matrix = rows.T @ rows / 400
        values, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, size, 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert np.allclose(values, expected, rtol=1e-12)
        assert np.linalg.norm(matrix @ vectors - vectors * values) < 1e-12 * expected[0]
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitening_equals_dense_eigenvectors(spark):
    made = np.random.default_rng(1).standard_normal((300, 7)) * [5, 4, 3, 2, 1, 1, 1]
    lists = made.tolist() + made[:50].tolist() + [None, [1.0, None] + [0.0] * 5, [float("nan")] * 7, [float("inf")] * 7, [1.5, -2.0], []]
    table = spark.createDataFrame([(k, x, "kept") for k, x in enumerate(lists)], "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(table, keep=["vec_id"]).collect()

    whole = {k: np.floor(256 * np.array(x + [0.0] * (7 - len(x)))).astype(int) for k, x in enumerate(lists)
             if x is not None and all(c is not None and np.isfinite(c) for c in x)}
    fitted = np.unique(list(whole.values()), axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert sorted((row["vec_id"], row["component"]) for row in found) == [(k, c) for k in sorted(whole) for c in (1, 2, 3, 4)]
    for c in range(4):
        some = [row for row in found if row["component"] == c + 1]
        place = np.array([(whole[row["vec_id"]] - sums / n) @ vectors[:, c] / np.sqrt(values[c]) for row in some])
        given = np.array([row["whitened"] for row in some])
        assert np.allclose(given * np.sign(given @ place), place, atol=1e-9)
        assert np.isclose(some[0]["explained"], values[c] / values.sum()) and some[0]["identity_error"] < 1e-9
    assert all(row["n"] == n and row["deviation"] == ((n * whole[row["vec_id"]] - sums) ** 2).sum() for row in found)
    assert len(whitening.whiten(table).columns) == 9
    # No component without variance.
    assert whitening.whiten(table.limit(1)).count() == whitening.whiten(table.limit(0)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    assert whitening._deviations(np.array([[3, 1], [1 << 40, 0]]), 1 << 10, [0, 0]) == [10 << 20, None]


def test_prefix_counts_of_weighted_rows():
    rows = np.array([[1, 2, 3], [1, 2, 0], [1, 4, 0], [5, 0, 0]], np.uint64)
    at, lengths, totals = collocations.frequent_prefixes(rows, np.array([4, 3, 1, 2]), 3)
    found = {(tuple(rows[k, :size].tolist()), total) for k, size, total in zip(at, lengths, totals.tolist())}
    assert found == {((1,), 8), ((1, 2), 7), ((1, 2, 3), 4)}
