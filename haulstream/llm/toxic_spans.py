"""Toxicity: a linear-chain conditional random field tags offending words.

Labels exist for whole documents only. Word features that occur in toxic
documents and hardly ever in clean ones give the words of the training texts
their labels. A two-state field (clean, toxic) is fitted to these sequences, with
weights for word features and for the steps between states. Forward-backward
marginals then give each word of a text its probability of being toxic; they
aggregate to a document score and to the offsets of the offending spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm import text
from haulstream.llm.sides import sent_if_small
from haulstream.workspace import checkpoint_root

_WORD = re.compile(r"[^\W\d_]+")
_STOP = re.compile(r"[.!?\n]+")
# Word beginnings that serve as features beside the word itself.
PREFIXES = (3, 4, 5, 6)
# Sentences that the field is fitted to, about, and words of one of them at most.
TRAINING_SENTENCES = 20_000
SENTENCE_WORDS = 200
# Likelihood ratio (chi-squared with one degree of freedom) that a marker must exceed.
CHANCE = 20.0
# Words whose weight a task remembers.
REMEMBERED_WORDS = 500_000


def features(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) > n)]


@dataclass
class Field:
    """Weights of the toxic state against the clean one."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray  # log weight of each step, [from, to]
    scale: tuple[float, float]  # of the document score

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(x, 0.0) for x in features(word))


def marginals(emissions: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probability of the toxic state, for chains with these first words.

    Also returns the forward and backward log odds, from which the expected steps
    follow. All chains advance together, one word at a time.
    """

    def over(odds: np.ndarray, table: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + table[1, 1], table[0, 1]) - np.logaddexp(odds + table[1, 0], table[0, 0])

    sizes = np.diff(np.concatenate([starts, [len(emissions)]]))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    ends = starts + sizes - 1
    forward, backward = emissions.copy(), np.zeros(len(emissions))
    counts = np.searchsorted(-sizes, -np.arange(1, sizes[0] if len(sizes) else 0), "left")
    for k, n in enumerate(counts.tolist(), 1):
        forward[starts[:n] + k] += over(forward[starts[:n] + k - 1], steps)
        after = ends[:n] - k + 1
        backward[after - 1] = over(backward[after] + emissions[after], steps.T)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), forward, backward


def fit(sentences: list[list[str]], labels: list[list[bool]], rounds: int = 150, rate: float = 0.5) -> Field:
    """Fit the field to labelled words, given as non-empty sentences, by gradient ascent.

    Adaptive step sizes (Adagrad) and a small quadratic penalty keep it stable.
    """
    words = [w for s in sentences for w in s]
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(words))}
    known = {x: k for k, x in enumerate(dict.fromkeys(x for w in vocabulary for x in features(w)))}
    pairs = np.array([(k, known[x]) for w, k in vocabulary.items() for x in features(w)], np.int64).reshape(-1, 2)
    at = np.array([vocabulary[w] for w in words], np.int64)
    toxic = np.array([bad for s in labels for bad in s], float)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sentences])])[:-1].astype(np.int64)
    follows = np.ones(len(words), bool)
    follows[starts] = False
    later = np.flatnonzero(follows)
    truth = np.zeros((2, 2))
    np.add.at(truth, (toxic[later - 1].astype(int), toxic[later].astype(int)), 1)
    weights = np.zeros(len(known) + 1)
    steps, seen, seen_steps = np.zeros((2, 2)), np.full(len(known) + 1, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds if words else 0):
        per_word = np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(vocabulary)) + weights[-1]
        emissions = per_word[at]
        chance, forward, backward = marginals(emissions, starts, steps)
        gap = np.bincount(at, toxic - chance, len(vocabulary))
        slope = np.append(np.bincount(pairs[:, 1], gap[pairs[:, 0]], len(known)), gap.sum()) - 0.1 * weights
        a, b = forward[later - 1], (emissions + backward)[later]
        joint = np.stack([steps[i, j] + i * a + j * b for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0)) if len(later) else joint
        slope_steps = truth - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2) - 0.1 * steps
        seen += slope**2
        seen_steps += slope_steps**2
        weights += rate * slope / np.sqrt(seen)
        steps += rate * slope_steps / np.sqrt(seen_steps)
    return Field({x: float(weights[k]) for x, k in known.items() if abs(weights[k]) > 1e-3}, float(weights[-1]), steps, (0.0, 1.0))


def _sentences(value: str) -> Iterator[list[str]]:
    for line in _STOP.split(value.lower()):
        words = _WORD.findall(line)
        for k in range(0, len(words), SENTENCE_WORDS):
            yield words[k : k + SENTENCE_WORDS]


def train(labelled: DataFrame, column: str = "text", label: str = "toxic") -> Field:
    """Learn the field from documents with a label of 0 or 1; rows with any other label are left out.

    Feature counts cover all labelled rows, equal texts once for each label. The field itself is fitted to at most
    twice ``TRAINING_SENTENCES`` sentences, chosen by a hash, about half of them with
    marked words. Without toxic documents nothing is toxic.
    """
    rows = labelled.select(F.coalesce(column, F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic"))
    checkpoint_root(labelled.sparkSession)
    text.limit_batches(labelled.sparkSession)
    # Many copies of one text would make all its words look telling.
    rows = rows.where("toxic in (0, 1)").distinct().checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for value, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for x in {x for w in set(_WORD.findall(value.lower())) for x in features(w)}:
                    seen.setdefault(x, [0, 0])[toxic] += 1
            yield pa.record_batch(
                {"feature": pa.array(list(seen), pa.string()), "clean": pa.array([v[0] for v in seen.values()], pa.int64()),
                 "toxic": pa.array([v[1] for v in seen.values()], pa.int64())}
            )

    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    clean, toxic = max(totals.get(0, 0), 1), totals.get(1, 0)
    if not toxic:
        return Field({}, -10.0, np.zeros((2, 2)), (-10.0, 1.0))
    counted = rows.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    # A marker is much commoner in toxic documents, and its likelihood ratio against an even spread is
    # beyond what chance gives some of a million features.
    share = toxic / (toxic + clean)
    odds = F.log(((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 0.1) / clean))
    seen = F.col("toxic") + F.col("clean")
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / seen / share)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / seen / (1 - share))).otherwise(0.0)
    )
    marked = counted.where("toxic > 0").withColumns({"odds": odds, "ratio": ratio}).where(f"odds > 3 and ratio > {CHANCE}")
    marked = marked.select("feature").checkpoint()

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                found = list({x for w in set(_WORD.findall(value.lower())) for x in features(w)})
                yield pa.record_batch({"of": pa.array([row] * len(found), pa.int64()), "feature": pa.array(found, pa.string())})

    # Each toxic document gets the markers that it uses, however many there are in all.
    bad_rows = rows.where("toxic = 1").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    marks = bad_rows.select("id", "text").mapInArrow(used, "of long, feature string").join(sent_if_small(marked), "feature")
    marks = marks.groupBy("of").agg(F.collect_list("feature").alias("marks"))
    bad_rows = bad_rows.join(marks, F.col("id") == F.col("of"), "left").select("text", "marks")
    with_marks = rows.where("toxic = 0").select("text", F.lit(None).cast("array<string>").alias("marks")).unionByName(bad_rows)

    # Shares that give about half of the sentences to each kind; toxic documents have a few marked ones each.
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    half = TRAINING_SENTENCES / 2
    shares = {True: half / (5 * toxic), False: half / (chars / 60 + 1)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bad = [], []
            for value, marks in zip(batch["text"].to_pylist(), batch["marks"].to_pylist()):
                known = set(marks or ())
                for words in _sentences(value):
                    tags = [bool(known) and any(x in known for x in features(w)) for w in words]
                    if crc32(" ".join(words).encode()) < shares[any(tags)] * 2**32:
                        found.append(words)
                        bad.append(tags)
            yield pa.record_batch({"words": pa.array(found, pa.list_(pa.string())), "bad": pa.array(bad, pa.list_(pa.bool_()))})

    sentences = with_marks.mapInArrow(cut, "words array<string>, bad array<boolean>").where("size(words) > 0")
    sample = sentences.orderBy(F.xxhash64("words"), "words", "bad").limit(2 * TRAINING_SENTENCES).collect()
    field = fit([r["words"] for r in sample], [r["bad"] for r in sample])
    return Field(field.weights, field.bias, field.steps, _calibrate(rows, field))


def _evidence(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log odds of each document's most toxic word; a long text gains nothing from many harmless words."""
    chance = np.clip(chance, 1e-9, 1 - 1e-9)
    most = np.full(len(first) - 1, -20.0)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        most[filled] = np.maximum.reduceat(np.log(chance / (1 - chance)), first[:-1][filled])
    return most


def _calibrate(rows: DataFrame, field: Field) -> tuple[float, float]:
    """Offset and slope of a logistic curve from evidence to label, fitted to counts in 200 steps of evidence."""
    scored = _tag(rows, "text", field, ["toxic"])
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(30.0), "evidence")) * 4)
    table = np.array(scored.groupBy(step, "toxic").count().collect(), float)
    x, y, n = table[:, 0] / 4, table[:, 1], table[:, 2]
    design = np.stack([np.ones(len(x)), x], axis=1)
    w = np.array([0.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.5 * (w - [0, 1])
        w = w + np.clip(np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.5 * np.eye(2), slope), -1, 1)
    return float(w[0]), float(max(w[1], 0.05))


def _tag(docs: DataFrame, column: str, field: Field, keep: list[str] | None) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(field)
    cache: dict[str, float] = {}

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = model.value
        evidence, spans = [], []
        for row, end, _, _ in text.text_slices(texts):
            emissions, chains, first = [], [], [0]
            values = texts[row:end].to_pylist()
            for value in values:
                for line in _STOP.split(value):
                    if words := _WORD.findall(line):
                        chains.append(len(emissions))
                        for w in words:
                            weight = cache.get(w)
                            if weight is None:
                                if len(cache) >= REMEMBERED_WORDS:
                                    cache.clear()
                                weight = cache[w] = known.emission(w.lower())
                            emissions.append(weight)
                first.append(len(emissions))
            chance, _, _ = marginals(np.array(emissions, float), np.array(chains, np.int64), known.steps)
            evidence += _evidence(chance, np.array(first)).tolist()
            toxic = np.concatenate([[0], np.cumsum(chance >= 0.5)])[first]
            for k, value in enumerate(values):
                here = []
                if toxic[k + 1] > toxic[k]:
                    tagged = chance[first[k] : first[k + 1]] >= 0.5
                    here = [{"start": m.start(), "end": m.end()} for m, bad in zip(_WORD.finditer(value), tagged) if bad]
                spans.append(here)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(evidence, pa.float64()), pa.array(spans, kind)]

    return text.map_text(docs, column, compute, "evidence double, toxic_spans array<struct<start: int, end: int>>", keep)


def score(docs: DataFrame, field: Field, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the chance that the text is toxic, and ``toxic_spans``, the offending words' code point offsets.

    Null, empty and wordless texts get the score of a text without toxic words
    and no spans. ``keep`` names the columns of ``docs`` to return, all by default.
    """
    kept = docs.columns if keep is None else keep
    offset, slope = field.scale
    tagged = text.numbered(_tag(docs, column, field, kept))
    n = len(kept)
    chance = 1 / (1 + F.exp(-(F.col(f"c{n}") * slope + offset)))
    return tagged.select(*[f"c{k}" for k in range(n)], chance, f"c{n + 1}").toDF(*kept, "score", "toxic_spans")
