"""Document fingerprints from spot signatures.

Wherever a very common word stands in a text, the next content words after it
form a signature.  A text's fingerprint is the set of its signatures, which
changes little when a text is edited and differs between texts.  Everything
here is column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsite.llm.quality import let, split_words
from gridsite.sources.reports import read_table

#: The most common words of English, German, French and Spanish, after which signatures begin.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine einer er für ist mit sich sie und von zu "
    "au dans de des du en est et la le les par pour que qui sur un une "
    "como con del el los las más no para por se su una y"
).split()

#: Characters of one signature in a fingerprint.
WIDTH = 16


def signatures(text: Column, chain: int = 2) -> Column:
    """Distinct signatures of a text, in order: a common word with the ``chain`` content words after it.

    A text in which no common word has content words after it gets the runs of
    ``chain`` + 1 words instead, or all its words as one.
    """

    def after_common_words(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(COMMON_WORDS), i)), lambda i: i.isNotNull())
        content = F.filter(words, lambda w: ~w.isin(COMMON_WORDS))

        def chains(spots: Column) -> Column:
            # the j-th common word, at place p, has p - j content words before it
            hashes = F.transform(
                spots["places"],
                lambda p, j: F.when(
                    p - j + chain <= F.size(spots["content"]),
                    F.xxhash64(F.get(words, p), *(F.get(spots["content"], p - j + k) for k in range(chain))),
                ),
            )
            return F.filter(hashes, lambda h: h.isNotNull())

        return let(F.struct(places.alias("places"), content.alias("content")), chains)

    def all_runs(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - chain, F.least(F.size(words), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, chain + 1))))

    def found(words: Column) -> Column:
        return let(after_common_words(words), lambda s: F.when(F.size(s) > 0, s).otherwise(all_runs(words)))

    plain = F.regexp_replace(F.lower(text), r"[\p{Punct}]+", "")
    return F.sort_array(F.array_distinct(let(split_words(plain), found)))


def fingerprint(found: Column) -> Column:
    """Signatures as text, ``WIDTH`` hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), WIDTH, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    shared = let(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared)


def similar_pairs(sets: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of the rows (id, found) whose signature sets are alike.

    Sets are partitioned by length, in steps in which lengths differ by at most
    the factor that ``min_likeness`` allows, so that a set is compared only
    within its own partition and the next.  There only sets meet that share one
    of the first signatures by hash order, of which alike sets have one in
    common.  Rows with equal sets are compared once: ``a`` and ``b`` are the
    smallest ids of their sets.
    """
    step = F.floor(F.log(F.size("found").cast("double")) / F.log(F.lit(1 / min_likeness))).cast("int")
    one = sets.where(F.size("found") > 0).groupBy("found").agg(F.min("id").alias("id")).withColumn("step", step)
    first = F.slice("found", 1, F.size("found") - F.ceil(F.size("found") * min_likeness - 1e-9).cast("int") + 1)
    left = one.select("id", "found", "step", F.explode(first).alias("signature"))
    right = left.select("id", "found", F.explode(F.array(F.col("step"), F.col("step") - 1, F.col("step") + 1)).alias("step"), "signature")
    met = left.toDF("a", "x", "step", "signature").join(
        right.toDF("b", "y", "step", "signature"), ["step", "signature"]
    )
    near = F.least(F.size("x"), F.size("y")) >= min_likeness * F.greatest(F.size("x"), F.size("y"))
    pairs = met.where((F.col("a") < F.col("b")) & near).dropDuplicates(["a", "b"])
    return pairs.select("a", "b", likeness(F.col("x"), F.col("y")).alias("likeness")).where(F.col("likeness") >= min_likeness)


def with_next(df: DataFrame, order: str, carried: str) -> DataFrame:
    """Add ``next``: ``carried`` of the row that follows in ``order``; the first row follows the last.

    Rows are dealt into ranges of ``order``, as many as the session has shuffle
    partitions, and each range also gets the first row of the next one, so no
    task sees more than a range.  ``order`` must be a number.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    place = F.coalesce(F.size(F.filter(F.lit(cuts) if cuts else F.array(), lambda c: c < F.col(order))), F.lit(0))
    dealt = df.withColumn("_part", place)
    firsts = dealt.groupBy("_part").agg(F.min(order).alias(order)).orderBy("_part").collect()  # a row per range
    if not firsts:
        return df.withColumn("next", F.col(carried))
    before = {r[order]: firsts[i - 1]["_part"] for i, r in enumerate(firsts)}
    guests = dealt.where(F.col(order).isin(list(before))).withColumn(
        "_part", F.coalesce(*(F.when(F.col(order) == k, F.lit(p)) for k, p in before.items()))
    )
    along = Window.partitionBy("_part").orderBy("_guest", order)
    both = dealt.withColumn("_guest", F.lit(0)).unionByName(guests.withColumn("_guest", F.lit(1)))
    return both.withColumn("next", F.lead(carried).over(along)).where("_guest = 0").drop("_part", "_guest")


def fingerprint_documents(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Signature set and fingerprint of every whole text: id, found, fingerprint.  Null texts count as empty."""
    found = signatures(F.coalesce(F.col(text_col), F.lit("")))
    return df.select(F.col(id_col), found.alias("found")).select(id_col, "found", fingerprint(F.col("found")).alias("fingerprint"))


def fingerprint_stability(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints survive an edit and tell neighbouring documents apart.

    The edited text has the last quarter of its characters replaced by the
    first as many of the next document.  Returns the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited text and to the next document).  Null texts count
    as empty, and rows without an id are left out, having no next document.
    """
    text = F.coalesce(text_col, F.lit(""))
    docs = df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.struct(text.alias("text"), signatures(text).alias("found")).alias("own")
    )
    n = F.char_length("own.text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("own.text", F.lit(1), n - quarter), F.substring("next.text", F.lit(1), quarter))
    sets = with_next(docs, "id", "own").select(
        "id",
        n.cast("long").alias("n_chars"),
        let(edited, lambda e: F.struct(F.sha2(e.cast("binary"), 256).alias("sha256"), signatures(e).alias("found"))).alias("edited"),
        F.col("own.found").alias("own"),
        F.col("next.found").alias("next"),
    )
    own, changed = F.col("own"), F.col("edited.found")
    return sets.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.col("edited.sha256").alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next")).alias("near_next"),
    )


def fingerprint_stability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_stability(read_table(spark, folder, "documents"))
