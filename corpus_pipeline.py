"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept.  Its result is
written as Parquet and read again, so a stage that fails can start over from
the last result.

Documents without text are too short and go in the first stage.  Without any
language label the second one keeps all documents.  Of repeated rows one stays.
An empty table gives no sequences.
"""

from __future__ import annotations

import gc
import os

from pyspark.sql import DataFrame, SparkSession

from gridsite.llm.languages import fit_languages, keep_identified
from gridsite.llm.near_duplicates import drop_near_duplicates
from gridsite.llm.packing import pack_documents
from gridsite.llm.quality import keep_good_documents
from gridsite.session import fresh_dir
from gridsite.sources.reports import read_table


def release_finished(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of earlier stages.

    It does so once the garbage collectors have found that nothing refers to
    them, which can take hours in a driver with memory to spare.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return keep_good_documents(docs)


def identified_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are mainly in one language."""
    release_finished(spark)
    return keep_identified(docs, fit_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    release_finished(spark)
    return drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    release_finished(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("language identification", identified_documents),
    ("near duplicates", distinct_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    out = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{out}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
