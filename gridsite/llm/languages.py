"""Language identification of documents that may mix languages.

Words are scored under each language by their character trigrams.  Expectation
maximisation then estimates in what proportions a document's words come from
the languages, and a penalty per language decides how many it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.llm.words import CHUNK_BYTES
from gridsite.sources.reports import read_table

#: Trigrams are hashed into this many buckets.
BUCKETS = 1 << 17
UNKNOWN = "und"

#: Letters A-Z lower-cased, other ASCII characters as spaces, bytes of other characters as they are.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram bucket (rows) in every language (columns)."""

    languages: list[str]
    table: np.ndarray


def _runs(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes, about a chunk at a time, with the place of each run's first text.

    A text longer than a chunk is a run of its own.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        if run and size + len(raw) > CHUNK_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(raw)
        size += len(raw)
    if run:
        yield first, run


def _trigrams(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter; where words start among the letters; words per text."""
    data = _LETTERS[np.frombuffer(b" " + b" ".join(run) + b" ", dtype=np.uint8)]
    letters = np.flatnonzero(data != 32)
    codes = data[letters - 1] * np.uint32(0x9E3779B1) ^ data[letters] * np.uint32(0x85EBCA6B) ^ data[letters + 1] * np.uint32(0xC2B2AE35)
    starts = np.flatnonzero(data[letters - 1] == 32)
    ends = np.cumsum([len(r) + 1 for r in run])
    words = np.diff(np.searchsorted(letters[starts], ends, side="right"), prepend=0)
    return (codes >> np.uint32(15)).astype(np.int32), starts, words


def fit_languages(
    df: DataFrame, *, max_documents: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Trigram statistics of the labelled documents of ``df``.

    At most about ``max_documents`` documents are used, an equal part of them
    for each language, drawn by a hash of their ids.  The model has ``BUCKETS``
    numbers per language, whatever the size of the table; without labels it has
    no language.
    """
    labelled = df.select(id_col, text_col, label_col).where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    sizes = {str(label): n for label, n in labelled.groupBy(label_col).count().collect()}
    below = {label: int(1_000_000 * max_documents / len(sizes) / n) + 1 for label, n in sizes.items()}
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in below.items() for x in pair)), F.col(label_col).cast("string")) if below else F.lit(0)
    sample = labelled.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for first, run in _runs(batch.column(0).to_pylist()):
                buckets, starts, words = _trigrams(run)
                at = np.append(starts, len(buckets))[np.cumsum(words)]
                for label, part in zip(labels[first:], np.split(buckets, at[:-1])):
                    if label not in totals:
                        totals[label] = np.zeros(BUCKETS, dtype=np.int64)
                    np.add.at(totals[label], part, 1)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["label", "bucket", "n"]
            )

    counts = (
        sample.select(text_col, F.col(label_col).cast("string"))
        .mapInArrow(count, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["label"].unique())
    table = np.full((BUCKETS, len(languages)), 0.2)
    table[counts["bucket"], [languages.index(x) for x in counts["label"]]] += counts["n"]
    # a letter stands in three trigrams, so each counts for a third
    return LanguageModel(languages, (np.log(table / table.sum(axis=0)) / 3).astype(np.float32))


def mixtures(
    likely: np.ndarray, words: np.ndarray, *, max_languages: int = 3, penalty: float = 4.0, rounds: int = 6
) -> np.ndarray:
    """Language proportions of each text, from its words' log-likelihoods by expectation maximisation.

    All languages are fitted first.  Then the best one, two, ... languages are
    fitted alone, and the set with the highest log-likelihood after
    ``penalty`` * log(number of words) for each further language is taken.
    """
    text = np.repeat(np.arange(len(words)), words)
    first = np.cumsum(words) - words
    top = likely.max(axis=1, keepdims=True)
    weight = np.exp(likely - top)
    n_languages = likely.shape[1]

    def fit(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = weight * shares[text]
            total = joint.sum(axis=1, keepdims=True) + 1e-30
            shares = np.add.reduceat(joint / total, first) / words[:, None]
        return shares, np.add.reduceat(np.log(total[:, 0]), first)

    everything, _ = fit(np.full((len(words), n_languages), 1 / n_languages, dtype=np.float32))
    place = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    best = best_score = None
    for k in range(1, min(max_languages, n_languages) + 1):
        start = np.where(place < k, everything + 1e-3, 0)
        shares, score = fit((start / start.sum(axis=1, keepdims=True)).astype(np.float32))
        score = score - penalty * (k - 1) * np.log(words + 1)
        if best is None:
            best, best_score = shares, score
        else:
            better = score > best_score
            best[better], best_score[better] = shares[better], score[better]
    return best


def predict(texts: list[str], model: LanguageModel, has_letter: np.ndarray) -> tuple[list[str], np.ndarray, list[str]]:
    """Main language, its share, and all languages by falling share, of each text."""
    shares = np.zeros((len(texts), len(model.languages)), dtype=np.float32)
    for first, run in _runs(texts) if model.languages else ():
        buckets, starts, words = _trigrams(run)
        if len(starts):
            likely = np.add.reduceat(model.table[buckets], starts)
            some = np.flatnonzero(words)
            shares[first + some] = mixtures(likely, words[some])
    order = np.argsort(-shares, axis=1, kind="stable")
    known = has_letter & (shares.max(axis=1, initial=0) > 0)
    main = [model.languages[o[0]] if k else UNKNOWN for o, k in zip(order, known)]
    sets = [",".join(model.languages[j] for j in o if s[j] > 0.01) if k else "" for o, s, k in zip(order, shares, known)]
    return main, np.where(known, shares.max(axis=1, initial=0), 0).astype(float), sets


def _predicted(model: LanguageModel, df: DataFrame):
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> tuple[list[str], np.ndarray, list[str]]:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        return predict(texts.to_pylist(), shared.value, has_letter)

    return run


def identify_languages(df: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Returns the id, lang_pred, score (the share of the text's words in that
    language, at most 1) and languages (all found, by falling share), one row
    for each input row.  Texts that are null or have no letter are ``und``
    with score 0.
    """
    find = _predicted(model, df)
    names = [id_col, "lang_pred", "score", "languages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, find(batch.column(1)))], names=names)

    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, languages string")


def keep_identified(df: DataFrame, model: LanguageModel, *, min_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is mainly in one known language, with the columns they came with.

    A model without languages can't judge, so all rows are kept.
    """
    if not model.languages:
        return df
    find = _predicted(model, df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.schema.get_field_index(text_col)), "")
            yield batch.filter(pa.array(find(texts)[1] >= min_share))

    return df.mapInArrow(run, df.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is left out of training, to measure accuracy on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
