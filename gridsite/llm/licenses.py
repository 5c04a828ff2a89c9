"""Finding license texts in documents by diagonal voting.

Documents and license templates are cut into overlapping runs of words.  A run
that stands at place p of a document and q of a template votes for the diagonal
p - q.  A phrase stands in a document where a diagonal has all its votes.
Longer notices may be edited: votes of neighbouring diagonals are merged, and a
span is confirmed when it holds enough of the notice within about its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsite.llm.quality import let, split_words
from gridsite.sources.reports import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words follow one another, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of license notices, which may stand in a document with changes, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}


def _lower(text: Column) -> Column:
    """A-Z lower-cased.  The Kelvin sign, whose lower case is k, is no such letter and stays apart."""
    return F.lower(F.replace(text, F.lit(chr(0x212A)), F.lit(chr(0x2126))))


def word_runs(words: Column, k: int) -> Column:
    """Hashes of all runs of ``k`` words."""
    starts = lambda w: F.slice(w, F.lit(1), F.greatest(F.size(w) - (k - 1), F.lit(0)))
    return let(
        words, lambda w: F.transform(starts(w), lambda x, i: F.xxhash64(x, *(F.get(w, i + j) for j in range(1, k))))
    )


def template_positions(spark: SparkSession, k: int) -> DataFrame:
    """Where each run of words stands in the templates: as many rows as the templates have words."""
    rows = [(i, t, label, t in PHRASES) for i, (t, label) in enumerate((PHRASES | NOTICES).items())]
    runs = spark.createDataFrame(rows, "template int, words string, label string, phrase boolean").withColumn(
        "runs", word_runs(F.split("words", " "), k)
    )
    return runs.select("template", "label", "phrase", F.size("runs").alias("size"), F.posexplode("runs").alias("q", "run"))


def scan_licenses(
    df: DataFrame, *, k: int = 2, band: int = 3, min_share: float = 0.5, min_votes: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License phrases and notices of every whole text.

    Returns the id, n_words, n_base (places of phrases), first_word and
    last_word (first and last such place), base_labels, labels (those of
    notices too) and score (the largest share found of a template).  Null and
    empty texts have no words and no labels.  A notice is found when at least
    ``min_votes`` of its runs and ``min_share`` of them all stand together; a
    shorter one must be whole.  There is one row for each input row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = split_words(_lower(text), SEPARATORS)
    places = df.select(
        F.col(id_col).alias("_id"),
        F.xxhash64(text).alias("_text"),
        let(words, lambda w: F.struct(F.size(w).alias("n_words"), word_runs(w, k).alias("runs"))).alias("_w"),
    ).select(
        "_id",
        "_text",
        "_w.n_words",
        # place 0 holds no run, so that every document keeps a row
        F.posexplode(F.concat(F.array(F.lit(None).cast("long")), F.col("_w.runs"))).alias("p", "run"),
    )
    templates = F.broadcast(template_positions(df.sparkSession, k))
    found = places.join(templates, "run", "left").where("template IS NOT NULL OR p = 0")
    document = ["_id", "_text", "n_words"]
    diagonals = found.groupBy(
        *document, "template", "label", "phrase", "size", (F.col("p") - 1 - F.col("q")).alias("diagonal")
    ).agg(F.size(F.collect_set(F.when(F.col("q").isNotNull(), F.col("p")))).alias("votes"), F.count("*").alias("copies"), F.min("p").alias("first"), F.max("p").alias("last"))

    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(band), F.lit(True))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, "template", "label", "phrase", "size", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").alias("start"),
             F.max("copies").alias("copies"))
    )
    share = F.least(F.lit(1.0), F.col("votes") / F.col("size"))
    whole = F.col("phrase") & (F.col("votes") == F.col("size"))
    enough = (share >= min_share) & (F.col("votes") >= F.least(F.col("size"), F.lit(min_votes)))
    near = ~F.col("phrase") & enough & (F.col("last") - F.col("first") < F.col("size") + 4 * band)
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        labels(whole).alias("base_labels"),
        labels(whole | near).alias("labels"),
        F.coalesce(F.max(F.when(whole | near, share)), F.lit(0.0)).alias("score"),
        # equal rows were counted together
        F.explode(F.array_repeat(F.lit(0), F.max(F.when(F.col("template").isNull(), F.col("copies"))).cast("int"))).alias("copy"),
    ).select(
        F.col("_id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        "n_base", "first_word", "last_word", "base_labels", "labels", "score",
    )


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
