"""Quality rules for documents: repetition within a text and boilerplate lines across a host's texts.

Everything here is column expressions, joins and aggregates.  A line counts as
boilerplate when it stands in many different texts of one host.  Documents that
consist mostly of such lines are depleted without them and are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.sources.reports import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
#: Windows of words that a text is compared by, and how many of them choose the texts to compare it with.
SKETCH, HUBS = 64, 12
MIN_WORDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separators: str = SPACE) -> Column:
    """The words of a text between runs of ``separators``."""
    return F.filter(F.split(text, separators), lambda w: w != "")


def _quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that the text has twice or more.

    Each window becomes one number made of its hash and its position, so that
    sorting brings equal windows together.
    """
    zero, whole = F.lit(0).cast("long"), F.lit(width).cast("long")

    def of_words(words: Column) -> Column:
        n = F.size(words).cast("long")

        def number(word: Column, i: Column) -> Column:
            window = F.xxhash64(word, *(F.get(words, i + k) for k in range(1, width)))
            return F.pmod(window, _quotient(F.lit(1 << 62), n)) * n + i

        def positions_of_repeats(numbers: Column) -> Column:
            def repeated(x: Column, i: Column) -> Column:
                beside = [_quotient(F.get(numbers, i + k), n) == _quotient(x, n) for k in (-1, 1)]
                return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

            return F.sort_array(F.transform(F.filter(numbers, repeated), lambda x: x % n))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(whole, F.coalesce(F.get(at, i + 1) - p, whole)))
            return F.aggregate(steps, zero, lambda total, step: total + step)

        starts = F.slice(words, F.lit(1), (n - (width - 1)).cast("int"))
        return let(let(F.sort_array(F.transform(starts, number)), positions_of_repeats), covered)

    return let(words, lambda w: F.when(F.size(w) > width, of_words(w)).otherwise(zero))


def text_rules(text: Column) -> dict[str, Column]:
    """Counts that the rules within one text use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    counts = let(
        split_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return {
        "_counts": counts,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def base_failed(min_words: int = MIN_WORDS, max_repeat_percent: int = 50) -> Column:
    """Too short, or too many of the words stand in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def text_sketch(text: Column, width: int = 3) -> Column:
    """The ``SKETCH`` smallest hashes of the different windows of ``width`` words."""

    def smallest(words: Column) -> Column:
        windows = F.transform(words, lambda w, i: F.hash(w, *(F.get(words, i + k) for k in range(1, width))))
        return F.slice(F.sort_array(F.array_distinct(windows)), 1, SKETCH)

    return let(split_words(F.lower(text)), smallest)


def near_copies(a: Column, b: Column, min_percent: int = 70) -> Column:
    """Whether at least ``min_percent`` of two texts' windows are in both, judged by the smallest of them all."""
    return let(
        F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH),
        lambda both: 100 * F.size(F.array_intersect(F.array_intersect(both, a), b)) >= min_percent * F.size(both),
    )


def copy_groups(texts: DataFrame) -> DataFrame:
    """The first near copy of each text that has one before it: _host, _copy, _group.

    ``texts`` has _host, _copy and _sketch.  A text is compared with up to
    ``HUBS`` others: for each of its smallest windows, the first text of its
    host that has this window among its own smallest.
    """
    windows = texts.select("_host", "_copy", F.explode(F.slice("_sketch", 1, HUBS)).alias("_window"))
    hubs = windows.groupBy("_host", "_window").agg(F.min("_copy").alias("_group"))
    pairs = windows.join(hubs, ["_host", "_window"]).where("_group < _copy").select("_host", "_copy", "_group").distinct()
    first = texts.select("_host", F.col("_copy").alias("_group"), F.col("_sketch").alias("_first"))
    return (
        pairs.join(texts, ["_host", "_copy"])
        .join(first, ["_host", "_group"])
        .where(near_copies(F.col("_sketch"), F.col("_first")))
        .groupBy("_host", "_copy")
        .agg(F.min("_group").alias("_group"))
    )


def common_lines(docs: DataFrame, lines: DataFrame, max_line_documents: int) -> DataFrame:
    """The lines that stand in more than ``max_line_documents`` different texts of a host: _host, line.

    Exact and near copies of a text count once, so that a group of them isn't
    taken for boilerplate.
    """
    held = lines.select("_host", "line", "_copy").distinct()
    often = held.groupBy("_host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_line_documents)
    held = held.join(often, ["_host", "line"], "left_semi").checkpoint()
    # one of each group of copies is chosen within the tasks first, so that a large group never meets in one
    texts = (
        docs.select("_host", F.xxhash64("_text").alias("_copy"), text_sketch(F.col("_text")).alias("_sketch"))
        .dropDuplicates(["_host", "_copy"])
        .join(held.select("_host", "_copy").distinct(), ["_host", "_copy"], "left_semi")
        .checkpoint()
    )
    return (
        held.join(copy_groups(texts), ["_host", "_copy"], "left")
        .select("_host", "line", F.coalesce("_group", "_copy").alias("_group"))
        .distinct()
        .groupBy("_host", "line")
        .agg(F.count("*").alias("texts"))
        .where(F.col("texts") > max_line_documents)
        .select("_host", "line")
        .checkpoint()
    )


def boilerplate_lines(docs: DataFrame, max_line_documents: int = 20) -> DataFrame:
    """Where documents have lines over their host's limit: _key, at (from 0) and chars.

    ``docs`` has _key, _host and _text.  A line, its case and white space
    normalised, is over the limit when it stands in more than
    ``max_line_documents`` different texts of the host, whatever the host's
    size.
    """
    lines = docs.select(
        "_key",
        "_host",
        F.xxhash64("_text").alias("_copy"),
        F.posexplode(
            F.transform(
                F.split("_text", "\n"),
                lambda x: F.struct(
                    F.xxhash64(F.lower(F.trim(F.regexp_replace(x, SPACE, " ")))).alias("line"),
                    F.char_length(x).alias("chars"),
                ),
            )
        ).alias("at", "_line"),
    ).select("_key", "_host", "_copy", "at", "_line.*")
    lines = lines.where("chars > 0")
    return (
        lines.join(common_lines(docs, lines, max_line_documents), ["_host", "line"])
        .groupBy("_key", "at")
        .agg(F.max("chars").alias("chars"))
    )


def is_depleted(removed: Column, chars: Column, max_removed_share: float = 0.7) -> Column:
    """Whether the lines over the limit hold most of a document's characters."""
    return removed > max_removed_share * chars


def depleted_documents(docs: DataFrame) -> DataFrame:
    """Keys of the documents that consist mostly of their host's boilerplate lines."""
    removed = boilerplate_lines(docs).groupBy("_key").agg(F.sum("chars").alias("removed"))
    sizes = docs.select("_key", F.char_length("_text").alias("chars")).distinct()
    return removed.join(sizes, "_key").where(is_depleted(F.col("removed"), F.col("chars"))).select("_key")


def without_lines(text: Column, places: Column) -> Column:
    """The text without its lines at ``places``, counted from 0."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), rest)


def _keyed(df: DataFrame, id_col: str, text_col: str, host_col: str) -> list[Column]:
    host, text = F.coalesce(F.col(host_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    return [F.xxhash64(F.col(id_col), host, text).alias("_key"), host.alias("_host"), text.alias("_text")]


def quality_report(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Every document's rule counts and whether it is kept.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept, one row for each input row, repeated
    rows and null ids included.  Null texts count as empty and fail; documents
    without a host share one.
    """
    keyed = df.select(F.col(id_col), *_keyed(df, id_col, text_col, host_col))
    rules = keyed.select(id_col, "_key", *(c.alias(n) for n, c in text_rules(F.col("_text")).items()))
    rules = rules.select(id_col, "_key", "_counts.*", "n_symbols", "n_dup_lines").withColumn("base_failed", base_failed())
    depleted = depleted_documents(keyed).withColumn("_depleted", F.lit(True))
    return rules.join(depleted, "_key", "left").select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("_depleted").isNull()).alias("kept"),
    )


def keep_good_documents(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The rows of ``df`` that pass all rules, their texts without the host's boilerplate lines.

    What is left of a text must still be long enough.  All other columns stay as
    they came.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("_row")
    keyed = df.select(row, *_keyed(df, id_col, text_col, host_col))
    rules = text_rules(F.col("_text"))
    passed = (
        keyed.select("_row", "_key", rules["_counts"].alias("_counts"))
        .select("_row", "_key", "_counts.*")
        .where(~base_failed())
    )
    removed = boilerplate_lines(keyed).groupBy("_key").agg(F.sum("chars").alias("_removed"), F.collect_list("at").alias("_places"))
    text = F.col(f"_row.`{text_col}`")
    cleaned = F.when(F.col("_places").isNull(), text).otherwise(without_lines(text, F.col("_places")))
    return (
        passed.join(removed, "_key", "left")
        .where(F.col("_removed").isNull() | ~is_depleted(F.col("_removed"), F.char_length(text)))
        .withColumn("_cleaned", cleaned)
        .where(F.col("_removed").isNull() | (F.size(split_words(F.col("_cleaned"))) >= MIN_WORDS))
        .select(*(F.col("_cleaned").alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in df.columns))
    )


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return quality_report(read_table(spark, folder, "documents"))
