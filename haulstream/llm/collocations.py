"""Collocations: phrases of two to five words that occur together more often than chance.

Phrases are counted by sorting suffixes, that is each word with the four that follow it.
Suffixes go to tasks by their leading words, so that one task holds all of a phrase. There
a multikey three-way quicksort sorts pointers to them word by word: the size of a part
whose words are equal is the count of a phrase, and parts that are too small to hold a
frequent phrase are given up.

Most suffixes never move. Two passes over the texts first count words, then pairs and
triples of frequent words by their hashes, and a suffix ends where these get rare. Tasks
know what is frequent by tables of bits of a fixed size; a wrong bit costs time and
changes no count.

Words are compared by 64-bit hashes that differ between languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.llm.sides import sent_if_small, stored
from haulstream.llm.text import byte_class, limit_batches, mix, pieces, split_words, text_slices, windows_of
from haulstream.workspace import checkpoint_root

LONGEST = 5
# Bits of a table of frequent words or runs of words: 8 MB.
TABLE_BITS = 1 << 26
# Pairs that are more frequent have their suffixes spread by the third word as well.
HOT_PAIR = 5_000_000
# Rows that a task adds up or sorts at once, and fields of them.
TASK_ROWS = 1 << 19
TASK_FIELDS = 1 << 20
# Rows that a task sends on together.
SENT_ROWS = 1 << 15
# Parts of a language that are ranked by themselves before the whole.
RANKED_SHARES = 64

BREAK = byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
IN_WORD = ~(BREAK | byte_class((0x20, 0x20), (0x09, 0x09)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Tally:
    """Adds up the counts of equal rows over the batches of a task. Full tables are sent on."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.rows = 0

    def add(self, key: np.ndarray, *columns: np.ndarray, counts: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Add rows of ``columns``, which are equal if their keys are; yields key, columns and counts when there are many."""
        self.parts.append((key, *columns, np.ones(len(key), np.int64) if counts is None else counts))
        self.rows += len(key)
        # Wide rows that hardly repeat would only take memory.
        most = min(TASK_ROWS, TASK_FIELDS // len(self.parts[0]))
        if self.rows > 2 * most:
            self._merge()
            if self.rows > most:
                yield from self.rest()

    def _merge(self) -> None:
        *columns, counts = (np.concatenate(each) for each in zip(*self.parts))
        order = np.argsort(columns[0])
        first = np.flatnonzero(np.r_[True, np.diff(columns[0][order]) != 0])
        at = order[first]
        self.parts = [(*[column[at] for column in columns], np.add.reduceat(counts[order], first))]
        self.rows = len(at)

    def rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        if self.rows:
            self._merge()
            yield self.parts[0]
        self.parts, self.rows = [], 0


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table of bits has each key."""
    place = keys & np.uint64(TABLE_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table with one bit set for each row of the only column."""
    place = keys.toDF("k").select((F.col("k").bitwiseAND(TABLE_BITS - 1) + 1).alias("k"))
    chunks = place.groupBy(F.bitmap_bucket_number("k").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("k")))
    table = np.zeros((TABLE_BITS >> 15, 1 << 12), np.uint8)
    for chunk, bits in chunks.toLocalIterator():
        table[chunk - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, ...]]]]:
    """For parts of the texts: word ids, whether the next word follows in the same piece, and a way to read language and word."""
    for batch in pieces(batches):
        language = batch["language"].to_numpy().view(np.uint64)
        for row, end, data, offsets in text_slices(batch["text"].cast(pa.string())):
            words = split_words(data, offsets, IN_WORD)
            if not len(words.starts):
                continue
            languages = np.repeat(language[row:end], np.diff(words.first))
            ids = mix(words.hashes() ^ languages)
            breaks = np.r_[0, np.cumsum(BREAK[data])]
            follows = np.r_[breaks[words.starts[1:]] == breaks[words.ends[:-1]], False]
            follows[words.first[1:][words.first[1:] > 0] - 1] = False

            def read(at: np.ndarray, words=words, languages=languages) -> tuple[np.ndarray, ...]:
                lower, found = LOWER[words.data].tobytes(), np.empty(len(at), object)
                found[:] = [lower[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                return languages[at], found

            yield ids, follows, read


def _as_rows(found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    for whole in found:
        for start in range(0, len(whole[0]), SENT_ROWS):
            columns = [c[start : start + SENT_ROWS] for c in whole]
            made = [c if c.dtype == object else np.ascontiguousarray(c).view(np.int64) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()).cast(pa.string()) if c.dtype == object else pa.array(c) for c in made], names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally, names = Tally(), ["w1", "language", "word", "a"]
    for ids, _, read in _texts(batches):
        distinct, at, counts = np.unique(ids, return_index=True, return_counts=True)
        yield from _as_rows(tally.add(distinct, *read(at), counts=counts), names)
    yield from _as_rows(tally.rest(), names)


def _frequent_runs(texts: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """``key, a``: hashes of the pairs and triples of frequent words that occur often enough."""
    known = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for ids, follows, _ in _texts(batches):
            frequent = _marked(known.value, ids)
            pair = follows[:-1] & frequent[:-1] & frequent[1:]
            keys = [windows_of(ids, 2)[pair], windows_of(ids, 3)[pair[:-1] & pair[1:]]]
            yield from _as_rows(tally.add(np.concatenate(keys)), ["key", "a"])
        yield from _as_rows(tally.rest(), ["key", "a"])

    return texts.mapInArrow(count, "key long, a long").groupBy("key").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every prefix of the rows of ``words`` that occurs often enough: a row that has it, its length and its count.

    A multikey quicksort that splits all its parts at once: each part has a pivot word at
    its depth, and pointers move to the side of smaller, equal or larger words. Equal parts
    go on with the next word. A word of 0 ends a row.
    """
    pointers, first = np.arange(len(words)), np.zeros(min(len(words), 1), np.int64)
    depth, found = np.zeros(len(first), np.int64), []
    while len(pointers):
        sizes = np.diff(np.r_[first, len(pointers)])
        part = np.repeat(np.arange(len(first)), sizes)
        at = words[pointers, depth[part]]
        pivot = at[first + sizes // 2]
        side = 3 * part + np.where(at == pivot[part], 1, np.where(at < pivot[part], 0, 2))
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        first = np.flatnonzero(np.r_[True, np.diff(side) != 0])
        totals = np.add.reduceat(counts[pointers], first)
        part, equal = side[first] // 3, side[first] % 3 == 1
        frequent = (totals >= least) & ~(equal & (pivot[part] == 0))
        depth = depth[part] + equal
        whole = frequent & equal
        found.append((pointers[first[whole]], depth[whole], totals[whole]))
        kept = frequent & (depth < words.shape[1])
        sizes = np.diff(np.r_[first, len(pointers)])
        pointers = pointers[np.repeat(kept, sizes)]
        depth, first = depth[kept], np.cumsum(np.r_[0, sizes[kept]])[:-1]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(each) for each in zip(*found))


def _equal_rows_added(rows: np.ndarray) -> np.ndarray:
    """Sorted rows whose last column is a count, with the counts of equal rows summed."""
    first = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(1)])
    return np.c_[rows[first, :-1], np.add.reduceat(rows[:, -1], first)]


def _frequent_phrases(texts: DataFrame, runs: np.ndarray, hot: np.ndarray, least: int) -> DataFrame:
    """``words, a`` of the phrases of two words or more that occur often enough.

    Suffixes are dealt by two leading words. Those that start with a hot pair are dealt by
    three instead, and the pair is counted on its own.
    """
    known = texts.sparkSession.sparkContext.broadcast((runs, hot))
    names = ["shortest", *[f"w{k}" for k in range(1, LONGEST + 1)], "a"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for ids, follows, _ in _texts(batches):
            pairs, pair, triple = windows_of(ids, 2), np.zeros(len(ids), bool), np.zeros(len(ids) + LONGEST, bool)
            pair[:-1] = follows[:-1] & _marked(known.value[0], pairs)
            triple[: max(len(ids) - 2, 0)] = pair[:-2] & pair[1:-1] & _marked(known.value[0], windows_of(ids, 3))
            at = np.flatnonzero(pair)
            held, inside = [ids[at], ids[at + 1]], np.ones(len(at), bool)
            for k in range(2, LONGEST):
                inside = inside & triple[at + k - 2]
                held.append(np.where(inside, ids[np.minimum(at + k, len(ids) - 1)], np.uint64(0)))
            rows = np.stack([np.full(len(at), 2, np.uint64), *held], 1)
            common = _marked(known.value[1], pairs[at])
            if common.any():
                deeper = rows[common & (rows[:, 3] != 0)]
                deeper[:, 0] = 3
                rows[common, 3:] = 0
                rows = np.concatenate([rows, deeper])
            key = np.zeros(len(rows), np.uint64)
            for column in rows.T:
                key = mix(key * _STEP + column)
            yield from without_key(tally.add(key, *rows.T))
        yield from without_key(tally.rest())

    def without_key(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        return _as_rows((columns[1:] for columns in found), names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def count(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for shortest in (2, 3):
                some = rows[rows[:, 0] == shortest]
                at, lengths, totals = frequent_prefixes(some[:, 1:-1], some[:, -1], least)
                at, lengths, totals = (each[lengths >= shortest] for each in (at, lengths, totals))
                phrases = some[at, 1:-1][np.arange(LONGEST) < lengths[:, None]]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.r_[0, lengths]), pa.int32()), pa.array(phrases))
                yield pa.RecordBatch.from_arrays([lists, pa.array(totals)], ["words", "a"])

        for batch in batches:
            if not len(batch):
                continue
            held.append(_equal_rows_added(np.stack([column.to_numpy() for column in batch.columns], 1)))
            if sum(map(len, held)) > TASK_ROWS:
                rows = np.concatenate(held)
                lead = np.c_[rows[:, :3], np.where(rows[:, 0] == 3, rows[:, 3], 0)]
                ends = np.flatnonzero((lead[1:] != lead[:-1]).any(1)) + 1
                end = ends[-1] if len(ends) else 0
                yield from count(rows[:end])
                held = [rows[end:]]
        if held:
            yield from count(np.concatenate(held))

    # Suffixes hardly repeat within a task, so they are sorted where they meet and not added up before.
    found = texts.mapInArrow(cut, ", ".join(f"{name} long" for name in names))
    found = found.repartition("shortest", "w1", "w2", F.when(F.col("shortest") == 3, F.col("w3")))
    return found.sortWithinPartitions("w1", "w2", "shortest", *names[3:-1]).mapInArrow(sort, "words array<long>, a long")


def _score(a: Column, n: Column, first: Column, rest: Column) -> Column:
    """``floor(1000 * a * n / (first * rest))`` in whole numbers of up to 38 digits."""
    wide = [c.cast("decimal(38,0)") for c in (a, n, first, rest)]
    return F.call_function("div", wide[0] * wide[1] * F.lit(1000), wide[2] * wide[3])


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two parts would by chance.

    Texts are read with A-Z in lower case; phrases end at ``.,;:!?`` and line breaks. A
    phrase occurs ``least`` times or more. It is cut in two where its score is lowest. Phrases
    that only ever occur inside one longer phrase are left out. A null language is ``und``,
    a null text has no words, and repeated rows count each time.

    Returns ``lang, rank, phrase, a, l, r, n, score``: counts of the phrase, its first and
    its second part, all words of the language, and the score.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    named = F.coalesce(F.col(language).cast("string"), F.lit("und"))
    rows = docs.select(named.alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    texts = rows.select(F.xxhash64("lang").alias("language"), "text")

    words = texts.mapInArrow(_count_words, "w1 long, language long, word string, a long")
    words = stored(words.groupBy("w1", "language", "word").agg(F.sum("a").alias("a")), "words")
    names = rows.select("lang").distinct().withColumn("language", F.xxhash64("lang"))
    totals = words.groupBy("language").agg(F.sum("a").alias("n")).join(names, "language").checkpoint()
    words = words.where(F.col("a") >= least)
    word_bits = _bit_table(words.select("w1"))
    runs = stored(_frequent_runs(texts, word_bits, least), "runs")
    bits, hot = (_bit_table(some.select("key")) for some in (runs, runs.where(F.col("a") > HOT_PAIR)))
    phrases = stored(_frequent_phrases(texts, bits, hot, least), "phrases")

    counts = phrases.union(words.select(F.array("w1"), "a"))
    # A phrase within a longer one of the same count is also within one that has a single word more.
    shorter = [F.slice("words", start, F.size("words") - 1) for start in (1, 2)]
    inside = phrases.where(F.size("words") > 2).select(F.explode(F.array(*shorter)).alias("words"), "a").distinct()
    cuts = phrases.join(inside, ["words", "a"], "left_anti").select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", 1, F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, LONGEST))
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    cuts = cuts.join(words.select(F.col("w1").alias("lead"), "language"), F.col("words")[0] == F.col("lead"))
    cuts = cuts.join(sent_if_small(totals), "language")
    lowest = F.min(F.struct(_score(*map(F.col, "anlr")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("words", "lang", "n", "a").agg(lowest)

    spelt = phrases.select("words", F.posexplode("words").alias("at", "w1")).join(words.select("w1", "word"), "w1")
    spelt = spelt.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    scored = scored.join(spelt, "words").select(
        "lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )
    # Each language is ranked in shares first, since one may have most phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
