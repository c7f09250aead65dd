"""Quality classifier: an interpolated modified Kneser-Ney n-gram model trained on trusted text.

The model predicts each byte of a text from those before it. Counts of all n-grams
are sharded by n-gram, and joins between the orders give every n-gram that the
documents use its interpolated probability. Documents are scored in blocks: a
block fetches the probabilities of its own n-grams by a join, so no task holds the
whole model. A document is kept if its perplexity stays below a limit taken from the
trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from haulstream.llm import text
from haulstream.llm.ranges import range_of
from haulstream.llm.sides import sent_if_small, stored
from haulstream.workspace import checkpoint_root

ORDER = 5
# Text of one block, in characters.
BLOCK_CHARS = 32_000_000
# Bytes of rows that are compressed together, and n-grams that are held before they are added up.
PACK_BYTES, HELD_GRAMS = 1 << 18, 1 << 20
# A language's limit: this quantile of its trusted documents' perplexity, with a margin. The model knows these documents,
# so others like them lie above; the fewer it learnt from, the more. The margin is this part over the root of their number.
# Texts that repeat one word lie close above fluent ones, so it is no wider than that.
QUANTILE, MARGIN = 0.99, 0.75


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts as integers, and how many each text has; a text starts after line breaks."""
    lead = np.full(ORDER - 1, 10, np.uint8)
    padded = np.insert(data, np.repeat(offsets[:-1], ORDER - 1), np.tile(lead, len(offsets) - 1))
    sizes = np.diff(offsets)
    grams = np.zeros(max(len(padded) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        grams <<= 8
        grams |= padded[k : k + len(grams)]
    inside = np.ones(len(padded), bool)
    starts = offsets[:-1] + np.arange(len(sizes)) * (ORDER - 1)
    for k in range(ORDER - 1):
        inside[starts + sizes + k] = False
    return grams[inside[: len(grams)]], sizes


def _added_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and the sums of their counts."""
    values, at = np.unique(np.concatenate(grams), return_inverse=True)
    return values, np.bincount(at, np.concatenate(counts), len(values))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, gram, trusted)``: n-grams that a block uses, and their count in its trusted texts."""
    for batch in batches:
        blocks, trusted = batch["block"].to_numpy(), batch["trusted"].to_numpy(zero_copy_only=False)
        for block in np.unique(blocks):
            seen, counts = [], []
            rows = batch.filter(pa.array(blocks == block))
            for row, end, data, offsets in text.text_slices(text.text_column(rows, "text")):
                grams, sizes = _grams(data, offsets)
                good = np.repeat(trusted[blocks == block][row:end], sizes)
                values, sums = _added_up([grams], [good])
                seen.append(values)
                counts.append(sums)
                if sum(map(len, seen[1:])) > max(HELD_GRAMS, len(seen[0])):
                    values, sums = _added_up(seen, counts)
                    seen, counts = [values], [sums]
            values, sums = _added_up(seen, counts)
            yield pa.record_batch({"block": np.full(len(values), block, np.int32), "gram": values, "trusted": sums.astype(np.int64)})


def _probabilities(grams: DataFrame) -> DataFrame:
    """``(gram, p)`` for every row of ``grams(gram, n)``, where ``n`` is the count in trusted text.

    Lower orders count the distinct characters before an n-gram instead of its
    occurrences. Each order has three discounts, for counts of one, two and more.
    """
    orders = {ORDER: grams}
    for k in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")
        orders[k] = orders[k + 1].groupBy(shorter).agg(F.sum((F.col("n") > 0).cast("long")).alias("n"))
    known = None
    for k in range(1, ORDER + 1):
        table = orders[k]
        n1, n2, n3, n4 = (x or 0 for x in table.agg(*[F.sum((F.col("n") == c).cast("long")) for c in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        cuts = [c - (c + 1) * y * more / n if n else c * 0.5 for c, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        d1, d2, d3 = (min(max(cut, 0.05), c - 0.05) for c, cut in enumerate(cuts, 1))
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        table = table.select("gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        table = table.join(contexts, "context")
        if known is None:
            lower = F.lit(1 / 256)
        else:
            table = table.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(known, "shorter")
            lower = F.col("p")
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("freed") * lower) / F.col("total")).otherwise(lower)
        known = table.select(F.col("gram").alias("shorter"), p.alias("p"))
    return known.withColumnRenamed("shorter", "gram")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a block as compressed Arrow batches, so that moving them costs little."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            rows = batch.filter(pa.array(blocks == block))
            step = max(PACK_BYTES * len(rows) // max(rows.nbytes, 1), 1)
            for start in range(0, len(rows), step):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                    out.write_batch(rows.slice(start, step))
                yield pa.record_batch({"block": pa.array([block], pa.int32()), "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _score(rows: DataFrame, column: str, model: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``rows`` with ``perplexity``; ``model`` has the probabilities for each ``block``, their last column."""
    at, kept = rows.columns.index(column), [rows.columns.index(name) for name in keep]
    schema = StructType([*[rows.schema.fields[k] for k in kept], StructField("perplexity", DoubleType())])

    def score(packed: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["gram"].to_numpy())
        grams, logs = known["gram"].to_numpy()[order], np.log(known["p"].to_numpy()[order].astype(np.float64))
        out = []
        for payload in packed["rows"]:
            for batch in pa.ipc.open_stream(payload.as_buffer()):
                means = []
                for _, _, data, offsets in text.text_slices(batch.column(at).cast(pa.string()).fill_null("")):
                    found, sizes = _grams(data, offsets)
                    total = np.concatenate([[0], np.cumsum(logs[np.searchsorted(grams, found)])]) if len(found) else np.zeros(1)
                    means.append(np.diff(total[offsets]) / np.maximum(sizes, 1))
                out.append(pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], pa.array(np.exp(-np.concatenate(means)))], schema.names))
        return pa.Table.from_batches(out) if out else to_arrow_schema(schema).empty_table()

    packed = rows.mapInArrow(_pack, "block int, rows binary")
    return packed.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(score, schema)


def _block(rows: DataFrame, key: str, column: str, blocks: int) -> Column:
    """Which of about as many equal blocks a row is in: ranges of a numeric key, so that a task has rows of few blocks.

    Rows whose key is no number, and all rows if many share a key, go by a hash.
    """
    spread = F.xxhash64(key, column)
    place = F.coalesce(F.col(key).cast("string").try_cast("long"), spread)
    cuts = rows.agg(F.percentile_approx(place, [k / blocks for k in range(blocks + 1)], 10_000)).first()[0] or []
    return range_of(rows, place if len(set(cuts)) == len(cuts) else spread, blocks)


def classify(
    docs: DataFrame, trusted: str, key: str = "doc_id", column: str = "text", language: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``perplexity``, ``limit`` and ``good``: whether the text reads like trusted text of its language.

    The model learns from the texts whose ``trusted`` column is true. A null or
    empty text has a perplexity of 1 and is good. A language without trusted
    documents, or a null one, takes the limit of all trusted documents; without any,
    all documents are good. ``key`` only serves to put rows into blocks, of any type; it
    may repeat or be null. ``keep`` names the columns to return, all by default.
    """
    checkpoint_root(docs.sparkSession)
    names = docs.columns
    frame = text.numbered(docs)
    at, flag, group, place = (names.index(name) for name in (column, trusted, language, key))
    chars = frame.agg(F.sum(F.length(f"c{at}"))).first()[0] or 0
    frame = frame.withColumn("block", _block(frame, f"c{place}", f"c{at}", int(chars // BLOCK_CHARS + 1)).cast("int"))

    sure = F.coalesce(F.col(f"c{flag}").cast("boolean"), F.lit(False))
    used = frame.select("block", F.col(f"c{at}").alias("text"), sure.alias("trusted"))
    used = used.mapInArrow(_count_grams, "block int, gram long, trusted long")
    used = used.groupBy("block", "gram").agg(F.sum("trusted").alias("trusted"))
    used = stored(used.sortWithinPartitions("block", "gram"), "grams")
    grams = stored(used.groupBy("gram").agg(F.sum("trusted").alias("n")), "counts")
    model = used.select("block", "gram").join(_probabilities(grams), "gram")
    model = stored(model.select("block", "gram", F.col("p").cast("float").alias("p")).sortWithinPartitions("block", "gram"), "model")

    kept = [names.index(name) for name in (names if keep is None else keep)]
    used = dict.fromkeys(f"c{k}" for k in [*kept, flag, group])
    # The trusted rows set the limits for all, so each text is scored once and the result written.
    scored = stored(_score(frame, f"c{at}", model, list(used)), "perplexities")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * (1 + MARGIN / F.sqrt(F.count("perplexity")))
    examples = scored.where(sure).withColumnRenamed(f"c{group}", "language")
    whole = examples.agg(limit).first()[0]
    limits = examples.where("language is not null").groupBy("language").agg(limit.alias("limit"))

    joined = scored.join(sent_if_small(limits), F.col(f"c{group}") == F.col("language"), "left")
    most = F.coalesce("limit", F.lit(whole).cast("double"))
    good = F.coalesce(F.col("perplexity") <= most, F.lit(True))
    out = [names[k] for k in kept]
    return joined.select(*[f"c{k}" for k in kept], "perplexity", most, good).toDF(*out, "perplexity", "limit", "good")
