"""Benchmark decontamination: an FM-index over each shard of documents finds test passages.

A test item is cut into windows of consecutive words. Each shard of documents is
turned into a compressed full-text index over word codes, and all windows are
searched in it at once, backwards, through the ranks of a wavelet matrix.
Sampled suffix positions locate the occurrences, and overlapping ones merge into
spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstream.llm import text

# Text of test items that is searched in one pass; more items take more passes.
PASS_CHARS = 32_000_000
# Every so many text positions, one suffix position is kept.
SAMPLE_STEP = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; zeros are separators, each unlike the others."""
    apart = symbols == 0
    rank = symbols.astype(np.int64) + apart.sum()
    rank[apart] = np.arange(apart.sum())
    width = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (following.max() + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2
        if rank[order[-1]] == len(order) - 1 or width >= len(order):
            return order


class FmIndex:
    """A full-text index of ``symbols``, whose runs of nonzero codes each end with a zero."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        before = np.where(order > 0, symbols[order - 1], 0)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1))])
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            one = (before >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(one)])
            self.levels.append((bit, ones, len(one) - int(ones[-1])))
            before = np.concatenate([before[~one], before[one]])
        # A run's first position is always sampled, so no walk leaves its run.
        self.sampled = (order % SAMPLE_STEP == 0) | (symbols[order - 1] == 0)
        self.place = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def _rank(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each code precedes the suffixes above its row."""
        low = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = (codes >> bit & 1).astype(bool)
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return rows - low

    def _preceding(self, rows: np.ndarray) -> np.ndarray:
        codes = np.zeros_like(rows)
        for _, ones, zeros in self.levels:
            one = ones[rows + 1] - ones[rows]
            codes = codes * 2 + one
            rows = np.where(one == 1, zeros + ones[rows], rows - ones[rows])
        return codes

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, position)`` of every occurrence of the phrases, given as rows of codes."""
        which = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        first, last = np.zeros(len(which), np.int64), np.full(len(which), len(self.place))
        for k in range(phrases.shape[1] - 1, -1, -1):
            codes = phrases[which, k]
            first = self.smaller[codes] + self._rank(codes, first)
            last = self.smaller[codes] + self._rank(codes, last)
            found = last > first
            which, first, last = which[found], first[found], last[found]
        count = last - first
        rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows: walk back to the next sampled one."""
        found = np.zeros(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            done = self.sampled[rows]
            found[active[done]] = self.positions[self.place[rows[done]]] + steps
            active, rows = active[~done], rows[~done]
            codes = self._preceding(rows)
            rows = self.smaller[codes] + self._rank(codes, rows)
            steps += 1
        return found


@dataclass
class Phrases:
    """Windows of test items as codes of their words; windows of one length stand together."""

    words: np.ndarray  # sorted word hashes; a word's code is its place plus one
    tables: list[np.ndarray]  # for each length, one row of codes per distinct window
    items: list[list[np.ndarray]]  # for each length, the numbers of each window's items
    names: list[str | None]  # item ids as text

    @staticmethod
    def of(names: list[str | None], texts: list[str | None], size: int) -> Phrases:
        hashes = []
        for _, _, data, offsets in text.text_slices(pa.array(texts, pa.string()).fill_null("")):
            words = text.split_words(data, offsets, text.ALPHANUMERIC)
            values = words.hashes()
            hashes += [values[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        windows: dict[int, dict[tuple, list[int]]] = {}
        for item, values in enumerate(hashes):
            codes = (np.searchsorted(known, values) + 1).tolist()
            length = min(size, len(codes))
            for k in range(len(codes) - length + 1 if length else 0):
                windows.setdefault(length, {}).setdefault(tuple(codes[k : k + length]), []).append(item)
        return Phrases(
            known,
            [np.array(list(found), np.int64) for found in windows.values()],
            [[np.unique(items) for items in found.values()] for found in windows.values()],
            names,
        )


def _runs(codes: np.ndarray, doc_of: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The text to index and each symbol's word: runs of words that occur in test items, each ended by a zero.

    A run shorter than the shortest window can hold no occurrence.
    """
    words = np.flatnonzero(codes)
    breaks = np.flatnonzero((np.diff(words) > 1) | (np.diff(doc_of[words]) > 0)) + 1
    starts = np.concatenate([[0], breaks]).astype(np.int64)
    sizes = np.diff(np.concatenate([starts, [len(words)]]))
    words = words[np.repeat(sizes >= shortest, sizes)]
    ends = np.cumsum(sizes[sizes >= shortest])
    return np.insert(codes[words], ends, 0), np.insert(words, ends, -1)


def _hits(words: text.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """For a shard: which words lie in an occurrence, and the distinct pairs of document and item."""
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    codes = np.where(phrases.words[at] == hashes, at + 1, 0)
    doc_of = np.repeat(np.arange(len(words.doc_starts)), np.diff(words.first))
    edges = np.zeros(len(codes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    symbols, word_of = _runs(codes, doc_of, min(table.shape[1] for table in phrases.tables))
    if len(symbols) > 1:
        index = FmIndex(symbols)
        for table, items in zip(phrases.tables, phrases.items):
            which, places = index.search(table)
            first = word_of[places]
            np.add.at(edges, first, 1)
            np.add.at(edges, first + table.shape[1], -1)
            seen = np.unique(np.stack([doc_of[first], which], axis=1), axis=0)
            pairs += [np.stack([np.full(len(items[w]), d), items[w]], axis=1) for d, w in seen]
    return np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _points(data: np.ndarray) -> np.ndarray:
    """The code point offset of each byte offset of a UTF-8 text."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


_FOUND = {
    "n_words": "long",
    "n_hit": "long",
    "items": "array<string>",
    "spans": "array<struct<start: int, end: int>>",
}
_ITEMS = pa.list_(pa.string())
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _search(phrases: Phrases, texts: pa.Array, known_items: list, known_spans: list) -> list[pa.Array]:
    """For each text: its number of words, of hit words, the items found, and spans in code points.

    ``known_items`` and ``known_spans`` are what an earlier pass has found.
    """
    n_words, n_hit, found, spans = [], [], [], []
    for row, _, data, offsets in text.text_slices(texts):
        words = text.split_words(data, offsets, text.ALPHANUMERIC)
        docs = len(words.doc_starts)
        n_words += np.diff(words.first).tolist()
        mine: list[list] = [[] for _ in range(docs)]
        cuts: list[list] = [[] for _ in range(docs)]
        hit = np.zeros(len(words.starts), bool)
        if phrases.tables and len(hit):
            hit, pairs = _hits(words, phrases)
            for doc, item in pairs.tolist():
                mine[doc].append(phrases.names[item])
        for doc in [d for d in range(docs) if known_spans[row + d]]:
            a, b = words.first[doc], words.first[doc + 1]
            points = _points(data[offsets[doc] : offsets[doc + 1]])[words.starts[a:b] - offsets[doc]]
            for span in known_spans[row + doc]:
                hit[a + np.searchsorted(points, span["start"]) : a + np.searchsorted(points, span["end"])] = True
            mine[doc] += known_items[row + doc]
        total = np.concatenate([[0], np.cumsum(hit)])
        n_hit += np.diff(total[words.first]).tolist()
        for doc in np.flatnonzero(np.diff(total[words.first])).tolist():
            a, b = words.first[doc], words.first[doc + 1]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]).astype(np.int8)))
            points = _points(data[offsets[doc] : offsets[doc + 1]])
            for first, last in turns.reshape(-1, 2):
                start, end = words.starts[a + first] - offsets[doc], words.ends[a + last - 1] - offsets[doc]
                cuts[doc].append({"start": int(points[start]), "end": int(points[end])})
        found += [sorted({name for name in names if name is not None}) for names in mine]
        spans += cuts
    return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, _ITEMS), pa.array(spans, _SPANS)]


def _passes(items: DataFrame, key: str, column: str, size: int):
    """The test items as broadcast phrases, in as many parts as their size asks for."""
    rows = items.select(F.col(key).cast("string").alias("name"), F.col(column).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // PASS_CHARS + 1
    for part in range(parts):
        found = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        yield items.sparkSession.sparkContext.broadcast(Phrases.of([r.name for r in found], [r.text for r in found], size))


def find_passages(
    docs: DataFrame, items: DataFrame, column: str = "text", item_key: str = "item_id", item_column: str = "text",
    size: int = 10, keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans`` of the test passages in each text.

    A passage is any occurrence of ``size`` consecutive words of an item, or of a
    whole item that is shorter. Words are runs of letters and digits without
    regard to the case of A-Z. ``items`` lists the ids, as sorted text, of all
    items with a passage in the document; ``spans`` are the merged hit words as
    code point offsets. Null, empty and wordless texts have no words and no
    hits; an item without words matches nothing; an item with a null id marks
    words but is not listed. Repeated rows are treated alike. ``keep`` names the
    columns of ``docs`` to return, all by default.
    """
    names = docs.columns
    kept = range(len(names)) if keep is None else [names.index(name) for name in keep]
    frame = text.numbered(docs).select(*{f"c{k}": 0 for k in [*kept, names.index(column)]})
    at, width = frame.columns.index(f"c{names.index(column)}"), len(frame.columns)
    found = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in _FOUND.items()))
    schema = StructType(frame.schema.fields + found.fields)
    for phrases in _passes(items, item_key, item_column, size):

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in text.pieces(batches):
                earlier = [column.to_pylist() for column in batch.columns[width + 2 :]] or [[None] * len(batch)] * 2
                made = _search(phrases.value, batch.column(at).cast(pa.string()).fill_null(""), *earlier)
                yield pa.RecordBatch.from_arrays(batch.columns[:width] + made, schema.names)

        frame = frame.mapInArrow(search, schema)
    return frame.select(*[f"c{k}" for k in kept], *_FOUND).toDF(*[names[k] for k in kept], *_FOUND)


def remove_passages(docs: DataFrame, items: DataFrame, column: str = "text", **options) -> DataFrame:
    """``docs`` with the test passages that ``find_passages`` finds cut out of each text; other rows stay as they are."""
    found = find_passages(docs, items, column, **options)
    names, at = docs.columns, docs.columns.index(column)
    found = text.numbered(found)
    spans = f"c{len(names) + 3}"
    kept = F.expr(
        f"""array_join(transform(sequence(0, size({spans})), k -> substring(c{at},
            if(k = 0, 0, {spans}[greatest(k - 1, 0)].end) + 1,
            if(k = size({spans}), length(c{at}), {spans}[least(k, size({spans}) - 1)].start)
              - if(k = 0, 0, {spans}[greatest(k - 1, 0)].end))), '')"""
    )
    cut = found.withColumn(f"c{at}", F.when(F.size(spans) > 0, kept).otherwise(F.col(f"c{at}")))
    return cut.select(*[f"c{k}" for k in range(len(names))]).toDF(*names)
