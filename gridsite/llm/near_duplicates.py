"""Groups of documents with nearly the same text, found with HyperMinHash sketches.

A document is the set of its two-word shingles.  Its sketch has a register per
bucket with the smallest hash that fell there, stored as the number of leading
zeros and the bits after them.  Documents that agree in all registers of a band
are candidates; a collision-corrected estimate from the sketches and then the
exact similarity of the full sets confirm a link.  Groups are what links join.

Copies with equal sets are taken together first.  In each band the documents
are compared with one of them, its hub, which joins most of a large group.
Those left in different groups are compared in blocks of bounded size, each
with matrix products inside one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.llm.words import mix, word_hashes
from gridsite.sources.reports import read_table

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
VALUE_BITS, MANTISSA_BITS = 40, 10
#: Shingles in a block of documents, and how many a document counts for at least.
BLOCK_SHINGLES, LEAST_SHINGLES = 1_000_000, 4_000


def shingle_sets(texts: list[str], width: int = 2) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, a bounded run of texts at a time.

    A text with fewer words than ``width`` is one shingle, one without words has none.
    """
    for first, words, counts in word_hashes(texts):
        runs = words.copy()
        for k in range(1, width):
            runs[:-k] = mix(runs[:-k] * np.uint64(3) + words[k:], k) if len(words) > k else runs[:-k]
        sets, at = [], 0
        for n in counts:
            part = runs[at : at + n - width + 1] if n >= width else mix(words[at : at + n].sum(keepdims=True), 99)[: min(n, 1)]
            sets.append(np.unique(part))
            at += n
        yield first, sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, one row each.

    A bucket that no element fell into gets its register from a second throw,
    and after that from the smallest of all elements under a hash of its own,
    so that small sets have full sketches that agree as often as the sets do.
    """
    sizes = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    empty = np.uint64((1 << 64) - 1)
    registers = np.full(len(sets) * REGISTERS, empty)
    low = np.uint64((1 << VALUE_BITS) - 1)
    for throw in (1, 2):
        x = mix(hashes, throw)
        slot = owner * REGISTERS + ((x >> np.uint64(VALUE_BITS)) % np.uint64(REGISTERS)).astype(np.int64)
        fallen = np.full(len(registers), empty)
        np.minimum.at(fallen, slot, x & low)
        registers = np.where(registers == empty, fallen, registers)
    first = np.cumsum(sizes) - sizes
    for i in np.unique(np.flatnonzero(registers == empty) // REGISTERS):
        row = registers[i * REGISTERS : (i + 1) * REGISTERS]
        holes = np.flatnonzero(row == empty)
        own = hashes[first[i] : first[i] + sizes[i]]
        row[holes] = (mix(own[None, :] ^ mix(holes.astype(np.uint64), 3)[:, None], 4) & low).min(axis=1)
    fraction, exponent = np.frexp(registers.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    codes = (VALUE_BITS - exponent) * (1 << MANTISSA_BITS) + np.maximum(mantissa, 0)
    return codes.astype(np.uint16).reshape(-1, REGISTERS)


def band_keys(codes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    bands = codes.reshape(len(codes), BANDS, ROWS).astype(np.uint64)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(codes), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(65537) + bands[:, :, k], 5)
    return key.view(np.int64)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Similarity from two sketches, less the agreements expected by chance (Yu and Weber, HyperMinHash)."""
    ratio = size_a / size_b
    by_chance = 0.1699 * REGISTERS / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
    return max(0.0, (np.count_nonzero(a == b) - by_chance) / REGISTERS)


def sketch_documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Set size, set key (equal for equal sets) and band keys of each document."""
    names = ["id", "n_shingles", "set_key", "bands"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1).to_pylist()):
                some = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                keys = [None] * len(sets)
                if some:
                    for i, row in zip(some, band_keys(sketches([sets[i] for i in some]))):
                        bands[i], keys[i] = row, int(mix(sets[i], 6).sum().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.int64()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=names,
                )

    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, n_shingles long, set_key long, bands array<long>")


def full_sets(needed: DataFrame, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sketch and whole shingle set of the documents whose id is among those needed."""
    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(needed, "id", "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1).to_pylist()):
                codes = [sketches([s])[0].tobytes() if len(s) else b"" for s in sets]
                ids = batch.column(0).slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(codes), pa.array([s.tobytes() for s in sets])], names=["id", "sketch", "shingles"]
                )

    return texts.mapInArrow(full, f"id {kind}, sketch binary, shingles binary")


def confirmed(pairs: DataFrame, df: DataFrame, id_col: str, text_col: str, min_percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    kind = df.schema[id_col].dataType.simpleString()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = full_sets(needed, df, id_col, text_col)
    # five standard deviations of the estimate below the limit
    least = min_percent / 100 - 5 * (min_percent / 100 * (1 - min_percent / 100) / REGISTERS) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for sketch_a, a, sketch_b, b in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                codes = np.frombuffer(sketch_a, np.uint16), np.frombuffer(sketch_b, np.uint16)
                alike = 100 * min(len(x), len(y)) >= min_percent * max(len(x), len(y)) and (
                    estimated_jaccard(*codes, len(x), len(y)) >= least
                )
                if alike:
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    alike = 100 * both >= min_percent * (len(x) + len(y) - both)
                keep.append(alike)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one, other = (sets.select(F.col("id").alias(c), F.col("sketch").alias(f"s{c}"), F.col("shingles").alias(f"x{c}")) for c in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "sa", "xa", "sb", "xb")
    return joined.mapInArrow(compare, f"a {kind}, b {kind}")


def linked_sets(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set, the place of the first one that links of similar sets lead to."""
    sizes = np.array([len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(found > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, width = np.zeros((len(sets), len(sets))), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        both += holds @ holds.T
    alike = 100 * both >= min_percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(alike, True)
    first = np.arange(len(sets))
    while True:
        nearer = np.where(alike, first[None, :], len(sets)).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def linked_in_blocks(
    rest: DataFrame, df: DataFrame, id_col: str, text_col: str, min_percent: int
) -> DataFrame:
    """Links (a, b) that join different components of a band; ``rest`` has band, id, n_shingles, component.

    The largest component of a band and the other documents are dealt into
    blocks.  Every block of the others meets all blocks, in a task for each two.
    A document comes back with one that it is linked to, not with all of them.
    """
    kind = df.schema[id_col].dataType.simpleString()
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES))).alias("weight")
    parts = rest.groupBy("band", "component").agg(F.count("*").alias("n"), weight, F.bit_xor(F.xxhash64("id")).alias("docs"))
    largest = F.max_by(F.struct("component", "weight"), F.struct("n", "component"))
    bands = (
        parts.groupBy("band")
        .agg(largest.alias("main"), F.sum("weight").alias("weight"), F.sum("n").alias("n"), F.bit_xor("docs").alias("docs"))
        .where("weight > main.weight")
        .dropDuplicates(["docs", "n"])  # bands of the same documents
        .select(
            "band",
            F.col("main.component").alias("main"),
            F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES).alias("others"),
            F.ceil(F.col("main.weight") / BLOCK_SHINGLES).alias("mains"),
        )
    )
    in_main, deal = F.col("component") == F.col("main"), F.xxhash64("id", F.lit("block"))
    block = F.when(in_main, F.col("others") + F.pmod(deal, "mains")).otherwise(F.pmod(deal, "others"))
    meets = F.sequence(F.lit(0).cast("long"), F.col("others") + F.when(in_main, 0).otherwise(F.col("mains")) - 1)
    dealt = rest.join(bands, "band").select("band", "id", block.alias("block"), F.explode(meets).alias("other"))
    dealt = dealt.select("band", "id", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def link(block: pa.Table) -> pa.Table:
        first = linked_sets([np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()], min_percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        ids = block.column("id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(first[moved]))})

    sets = full_sets(rest.join(bands, "band", "left_semi").select("id").distinct(), df, id_col, text_col)
    blocks = dealt.join(sets.select("id", "shingles"), "id")
    return blocks.groupBy("band", "one", "two").applyInArrow(link, f"a {kind}, b {kind}").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each end of the edges (a, b): id, component.

    Every vertex is merged into its smallest neighbour until no edge is left,
    which takes about as many steps as the logarithm of a group's width.
    """
    labels = None
    edges = edges.where("a <> b")
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")).checkpoint()
        if smallest.isEmpty():
            return labels if labels is not None else smallest.toDF("id", "component")
        if labels is None:
            labels = smallest.toDF("id", "component")
        else:
            moved = labels.join(smallest, labels["component"] == smallest["a"], "left")
            labels = moved.select("id", F.coalesce("to", "component").alias("component")).checkpoint()
        ends = edges.join(smallest.toDF("a", "_a"), "a").join(smallest.toDF("b", "_b"), "b")
        edges = ends.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a <> b").distinct()


def group_near_duplicates(
    df: DataFrame, *, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every document under links of at least ``min_percent`` Jaccard similarity.

    Returns the id, n_shingles, component_id (the smallest id in the group)
    and kept (whether the document is that one), one row for each input row.
    Documents without words, null texts included, are groups of their own.
    Rows without an id belong to no group (null) and are kept.
    """
    members = sketch_documents(df, id_col, text_col).checkpoint()
    copies = members.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"))
    bands = (
        members.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
        .select("id", "n_shingles", F.explode("bands").alias("band"))
    )
    hubs = bands.groupBy("band").agg(F.min_by("id", F.xxhash64("id")).alias("hub"), F.count("*").alias("_n")).where("_n > 1")
    shared = bands.join(hubs.drop("_n"), "band").where("id <> hub").checkpoint()
    pairs = shared.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near_hubs = connected(confirmed(pairs, df, id_col, text_col, min_percent).checkpoint())

    # documents of a band that no hub has joined can still be linked with each other
    placed = shared.join(near_hubs, "id", "left")
    rest = placed.select("band", "id", "n_shingles", F.coalesce("component", "id").alias("component")).checkpoint()
    links = linked_in_blocks(rest, df, id_col, text_col, min_percent)
    groups = connected(near_hubs.toDF("a", "b").union(links).checkpoint())

    of_sets = copies.join(groups, copies["first"] == groups["id"], "left").select(
        "set_key", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    found = members.drop("bands").join(of_sets, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with the columns it came with.

    Of rows that repeat both id and text one stays.  Rows without an id all stay.
    """
    groups = group_near_duplicates(df, id_col=id_col, text_col=text_col).where(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.min("kept").alias("_kept"), F.count("*").alias("_rows"))
    apart = ids.where("NOT _kept OR _rows > 1").checkpoint()
    columns = [F.col(f"`{c}`") for c in df.columns]
    alone = df.join(apart, id_col, "left_anti").select(*columns)
    repeated = df.join(apart.where("_kept"), id_col, "left_semi").dropDuplicates([id_col, text_col]).select(*columns)
    return alone.union(repeated)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
