"""Document fingerprints by I-Match over several random lexicon subsets.

The lexicon keeps the terms within a band of inverse document frequency: neither
the words of every text nor those of hardly any. A fingerprint hashes the sorted
distinct terms of a text once for each random subset of the lexicon. An edit changes
only the subsets that hold one of its words, so the share of equal hashes tells
how alike two texts are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm import text

# Band of inverse document frequency, as shares of the documents. A term in the band is in
# at least ``RAREST`` of the documents, so the lexicon has at most 1 / RAREST times as many
# terms as a mean document, whatever the corpus size.
RAREST, COMMONEST = 0.0005, 0.1
SUBSETS = 64


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text.text_slices(texts):
        words = text.split_words(data, offsets, text.ALPHANUMERIC)
        hashes = words.hashes()
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            if b == a and offsets[k + 1] > offsets[k]:
                # A text without words has its bytes as terms.
                yield text.distinct(text.mix(data[offsets[k] : offsets[k + 1]].astype(np.uint64) + np.uint64(1)))
            else:
                yield text.distinct(hashes[a:b])


def lexicon(docs: DataFrame, column: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms within the band, from the document frequencies of the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_terms(text.text_column(batch, column)))
            terms, docs_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            # The number of documents travels as a term of its own.
            yield pa.record_batch(
                {"term": pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), "docs": [len(batch), *docs_with.tolist()]}
            )

    counted = docs.select(column).mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = docs.count()
    band = counted.where(F.col("term").isNotNull() & F.col("docs").between(math.ceil(rarest * total), commonest * total))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def _fingerprint(terms: np.ndarray, known: np.ndarray) -> str:
    """Two digits for the density, then a byte for each subset at this density and at half of it.

    A zero byte stands for a subset without terms. Texts of like size share a
    density, at which most subsets hold few of their terms.
    """
    if len(known) and len(terms):
        inside = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
        terms = terms[inside] if inside.any() else terms
    density = max(0, int(len(terms)) // (SUBSETS // 2)).bit_length()
    digests = [np.zeros(0, np.uint8)]
    for halvings in (density, density + 1):
        draw = text.mix(terms + np.uint64(halvings))
        chosen = (draw >> np.uint64(32)) & np.uint64((1 << halvings) - 1) == 0
        sums = np.zeros(SUBSETS, np.uint64)
        np.add.at(sums, (draw[chosen] % np.uint64(SUBSETS)).astype(np.int64), text.mix(terms[chosen]))
        digests.append(np.where(sums == 0, 0, text.mix(sums) % np.uint64(255) + np.uint64(1)).astype(np.uint8))
    return f"{density:02x}" + np.concatenate(digests).tobytes().hex()


def fingerprints(texts: pa.Array, known: np.ndarray) -> list[str]:
    """Fingerprints of texts without nulls under the lexicon ``known``."""
    return [_fingerprint(found, known) for found in _terms(texts)]


def fingerprint(docs: DataFrame, known: np.ndarray, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with each whole text's fingerprint under the lexicon ``known``.

    Equal texts have equal fingerprints. A text without a lexicon term is hashed
    over all its terms, one without words over its characters; null and
    empty texts share the fingerprint without terms.
    """
    terms = docs.sparkSession.sparkContext.broadcast(known)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts, terms.value), pa.string())]

    return text.map_text(docs, column, compute, f"{name} string")


def likeness(one: str, other: str) -> float:
    """Share of equal hashes among the subsets that hold terms of either text, from 0 to 1."""
    if one == other:
        return 1.0
    levels = []
    for value in (one, other):
        digests = np.frombuffer(bytes.fromhex(value[2:]), np.uint8)
        first = int(value[:2], 16)
        levels.append({first: digests[:SUBSETS], first + 1: digests[SUBSETS:]})
    same = used = 0
    for level in levels[0].keys() & levels[1].keys():
        a, b = levels[0][level], levels[1][level]
        some = (a > 0) | (b > 0)
        same, used = same + int((some & (a == b)).sum()), used + int(some.sum())
    return same / used if used else 0.0
