"""The corpus stages in a row, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from haulstream.workspace import work_dir


def test_stages_keep_clean_documents_and_columns(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=15))
    texts[3] = texts[2]
    texts[5] += " " + passage
    for k in range(40, 60):
        texts[k] += " vileness"
    texts[60] = "".join(draw.choices("!#%&XYZ", k=600))
    rows = [(k, t, "en", "web", len(t)) for k, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "web", 0)]
    rows += rows[7:8] * 3
    # Columns named like those that stages use for themselves.
    clashing = ["1.5D as score", "'x' as good", "7 as duplicate_key", "'y' as trusted", "'z' as text_"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", *clashing)
    folder = work_dir(spark, "test_corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(40 <= k < 60)) for k in range(120) if k != 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = docs
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, folder).write.parquet(f"{folder}/{k}")
        kept = spark.read.parquet(f"{folder}/{k}")
        assert kept.columns == docs.columns
    left = {row["doc_id"]: row for row in kept.collect()}
    assert set(left) == set(range(120)) - {3, 60} - set(range(40, 60)) | {900, 901}
    assert passage not in left[5]["text"] and left[5]["text"].startswith(texts[5][:300])
    assert kept.count() == len(left) and left[9]["score"] == 1.5 and left[9]["duplicate_key"] == 7
    encoded = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"]: row["exact"] for row in encoded.collect()} == dict.fromkeys(left, True)

    empty = work_dir(spark, "test_corpus")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
