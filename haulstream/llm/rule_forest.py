"""Documents that break quality rules, and documents whose rule statistics are odd together.

Rules with fixed limits catch texts that are too short or repeat themselves. The rest is
judged by an isolation forest. Its trees split the statistics at random until documents
are alone, and those that are soon alone are anomalies. Labelled documents decide how soon
is too soon.

The trees grow on a sample of some ``SAMPLE`` labelled documents, mostly good ones. The limit
is set on all labelled documents, and every document is measured whole and judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm.text import NON_SPACE, byte_class, map_text, split_words, text_slices, windows_of
from haulstream.workspace import checkpoint_root

SYMBOLS = byte_class(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
IN_LINE = ~byte_class((0x0A, 0x0A))
# Words in a row that count as repeated when a text has them twice.
WINDOW = 3

# Texts with fewer words, or with more than this per cent of repeated ones, fail.
LEAST_WORDS = 50
MOST_REPEATED = 50

TREES = 100
TREE_ROWS = 256
DEPTH = 8
# Labelled documents that trees may grow on, and how many good ones there are for a bad one.
SAMPLE = 10_000
GOOD_FOR_BAD = 64
# Bad documents that must be caught for each good one that is lost.
LOSS = 4
# Steps of the limit between 0 and 1.
STEPS = 1000

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _seen_again(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its owner has it more than once, and whether it had it before."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    before, again = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    before[order] = np.r_[np.zeros(min(len(hashes), 1), bool), same]
    again[order] = before[order] | np.r_[same, np.zeros(min(len(hashes), 1), bool)]
    return again, before


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The statistics of some documents."""

    def per_document(marked: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marked)][at])

    words, lines = split_words(data, offsets, NON_SPACE), split_words(data, offsets, IN_LINE)
    in_word = NON_SPACE[data]
    documents = np.arange(len(offsets) - 1)

    filled = np.r_[0, np.cumsum(in_word)]
    filled = filled[lines.ends] > filled[lines.starts]
    of_line = np.repeat(documents, np.diff(lines.first))
    repeated_lines = np.zeros(len(filled), bool)
    repeated_lines[filled] = _seen_again(of_line[filled], lines.hashes(fold=False)[filled])[1]

    of_word = np.repeat(documents, np.diff(words.first))
    repeated = np.zeros(len(of_word), bool)
    if len(of_word) >= WINDOW:
        within = np.flatnonzero(of_word[WINDOW - 1 :] == of_word[: 1 - WINDOW])
        found = within[_seen_again(of_word[within], windows_of(words.hashes(fold=False), WINDOW)[within])[0]]
        for k in range(WINDOW):
            repeated[found + k] = True
    return [
        np.diff(words.first),
        # Every character has one byte that doesn't continue another.
        per_document(in_word & (data & 0xC0 != 0x80), offsets),
        per_document(SYMBOLS[data], offsets),
        per_document(repeated_lines, lines.first),
        per_document(repeated, words.first),
    ]


def statistics(texts: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, as columns."""
    found = [np.stack(_measure(data, offsets), 1) for _, _, data, offsets in text_slices(texts)]
    return np.concatenate([np.zeros((0, len(STATISTICS)), np.int64), *found])


def breaks_rules(found: np.ndarray) -> np.ndarray:
    words, repeated = found[:, 0], found[:, 4]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)


def _features(found: np.ndarray) -> np.ndarray:
    """What trees split: length of words and symbols per word, and repeats in steps, since few of them mean nothing."""
    words, chars, symbols, lines, repeated = found.T
    words = np.maximum(words, 1)
    return np.stack([chars / words, symbols / words, 20 * lines // words, 5 * repeated // words], 1)


def _mean_path(rows: int) -> float:
    """Mean path length in a random tree of so many rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma - (rows - 1) / rows) if rows > 2 else float(rows == 2)


@dataclass
class Forest:
    """Trees as arrays, one row for each tree; the children of node k are 2k + 1 and 2k + 2."""

    feature: np.ndarray  # what a node splits, -1 at a leaf
    split: np.ndarray
    length: np.ndarray  # path length of the documents that end at a leaf
    limit: float = np.inf  # score from which a document is an anomaly

    def score(self, found: np.ndarray) -> np.ndarray:
        """From 0 to 1: the sooner a document is alone, the higher."""
        features, rows, total = _features(found), np.arange(len(found)), np.zeros(len(found))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.zeros(len(found), np.int64)
            for _ in range(DEPTH):
                right = features[rows, feature[node]] >= split[node]
                node = np.where(feature[node] < 0, node, 2 * node + 1 + right)
            total += length[node]
        return 2.0 ** (-total / max(len(self.feature), 1) / _mean_path(TREE_ROWS))


def grow(found: np.ndarray) -> Forest:
    """Trees that split random features at random places, each grown on some of the rows."""
    features, draw, size = _features(found), np.random.default_rng(0), 2 ** (DEPTH + 1) - 1
    shape = (TREES if len(found) else 0, size)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    for feature, split, length in zip(forest.feature, forest.split, forest.length):
        parts = {0: features[draw.integers(len(features), size=TREE_ROWS)]}
        for node in range(size):
            if node not in parts:
                continue
            part, depth = parts.pop(node), (node + 1).bit_length() - 1
            low, high = part.min(0), part.max(0)
            if depth == DEPTH or (low == high).all():
                length[node] = depth + _mean_path(len(part))
                continue
            chosen = feature[node] = draw.choice(np.flatnonzero(low < high))
            # Never the lowest value, so that both sides have rows.
            split[node] = high[chosen] - draw.random() * (high[chosen] - low[chosen])
            right = part[:, chosen] >= split[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return forest


def fit(labelled: DataFrame, label: str, column: str = "text") -> Forest:
    """A forest with its limit, from documents whose ``label`` is 1 for good ones and 0 for bad ones.

    Only documents that break no rule take part, and equal statistics count once for each
    label. Unless there are both kinds, there is no limit.
    """
    checkpoint_root(labelled.sparkSession)

    def measure(texts: pa.Array) -> list[pa.Array]:
        found = statistics(texts)
        return [*map(pa.array, found.T), pa.array(breaks_rules(found))]

    columns = ", ".join(f"{name} long" for name in STATISTICS)
    rows = map_text(labelled.select(label, column), column, measure, f"{columns}, broken boolean", keep=[label])
    rows = rows.toDF("good", *STATISTICS, "broken").where("not broken and good is not null").drop("broken")
    rows = rows.withColumn("good", F.col("good").cast("boolean")).distinct().checkpoint()
    numbers = {row["good"]: row["count"] for row in rows.groupBy("good").count().collect()}
    none = Forest(*[np.zeros((0, 1))] * 3)
    if len(numbers) < 2:
        return none

    place = F.pmod(F.xxhash64(*STATISTICS), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("good"), SAMPLE / numbers[True]).otherwise(max(SAMPLE, GOOD_FOR_BAD) / GOOD_FOR_BAD / numbers[False])
    sample = np.array(sorted(rows.where(place < share).collect()), np.int64).reshape(-1, 1 + len(STATISTICS))
    good, bad = (sample[sample[:, 0] == kind, 1:] for kind in (1, 0))
    if not len(good):
        return none
    forest = grow(np.concatenate([good, bad[: -(-len(good) // GOOD_FOR_BAD)]]))

    def place_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack([batch[name].to_numpy() for name in STATISTICS], 1)
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array((forest.score(found) * STEPS).astype(np.int64))], ["good", "step"])

    counts = np.zeros((2, STEPS + 1))
    for good, step, n in rows.mapInArrow(place_scores, "good boolean, step long").groupBy("good", "step").count().collect():
        counts[int(good), step] = n
    # Shares of bad and good documents at each step or above it.
    caught, lost = (np.cumsum(each[::-1])[::-1] / each.sum() for each in counts)
    gain = caught - LOSS * lost
    if gain.max() > 0:
        forest.limit = int(gain.argmax()) / STEPS
    return forest


def judge(docs: DataFrame, forest: Forest, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``STATISTICS``, ``base_failed`` (breaks a rule), ``score`` and ``kept``.

    Null and empty texts have no words, so they break a rule. ``keep`` names the columns to
    return beside these, all by default.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = statistics(texts)
        broken, score = breaks_rules(found), forest.score(found)
        return [*map(pa.array, found.T), *map(pa.array, (broken, score, ~broken & (score < forest.limit)))]

    columns = ", ".join(f"{name} long" for name in STATISTICS)
    return map_text(docs, column, compute, f"{columns}, base_failed boolean, score double, kept boolean", keep)
