"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def story(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(90))


def packed(spark, folder, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return sorted({r.doc_id for r in corpus_pipeline.run(spark, folder).collect()})


def test_repeated_rows_and_no_labels(spark, scratch_dir):
    docs = [(i, story(i), None, "h", 1) for i in range(8)]
    docs += [docs[0], docs[0], (20, story(1), None, None, None), (21, None, None, "h", 0), (22, "too short", None, "h", 9)]
    found = packed(spark, scratch_dir, docs)
    assert found == list(range(8))


def test_empty_table(spark, scratch_dir):
    assert packed(spark, scratch_dir, []) == []
