"""Nearest neighbours by cosine, found in a forest of sorted hash strings.

Each tree gives every vector a string of symbols.  A symbol names the one of 128
directions, the axes of a random rotation and their opposites, that the vector
is nearest to, so near vectors share long prefixes.  A query descends to its own
prefix in every tree.  It then ascends in all trees at once, from the branches
whose directions are nearest to it outwards, until it has met enough vectors.

How many are enough is measured: a fixed number of sample queries is compared
with all vectors, and the ascent goes as far as most of their true neighbours
need.  Vectors are dealt by tree and first symbol, large branches in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsite.sources.reports import read_table

TREES, SYMBOLS, LENGTH = 4, 128, 4
AXES = SYMBOLS // 2
#: Queries that the ascent is measured with, the share of their neighbours to reach, and the least vectors to meet.
SAMPLE, REACH, LEAST = 256, 0.97, 2_000
#: Vectors of a branch in one task, and in a tree's prefix before a longer one is looked for.
BLOCK, DENSE = 50_000, 20_000
#: Candidates that are compared exactly, for each neighbour asked for.
SPARE = 4
STEPS = 2 * SYMBOLS - 1


@lru_cache(maxsize=256)
def rotation(tree: int, level: int, width: int) -> np.ndarray:
    """Random orthonormal axes, the same in every process."""
    drawn = np.random.default_rng([tree, level, width]).standard_normal((max(width, AXES), min(width, AXES)))
    q = np.linalg.qr(drawn)[0].astype(np.float32)
    return q if width >= AXES else np.ascontiguousarray(q.T)


def unit_rows(vectors: list) -> np.ndarray:
    x = np.array(vectors, dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def nearness(x: np.ndarray, tree: int, level: int) -> np.ndarray:
    """Cosine of each row with the directions that a tree's symbols stand for."""
    along = x @ rotation(tree, level, x.shape[1])
    return np.concatenate([along, -along], axis=1)


def hash_strings(x: np.ndarray, tree: int, length: int = LENGTH) -> np.ndarray:
    """A tree's string of symbols for each row, as a number of 7 bits a symbol."""
    string = np.zeros(len(x), dtype=np.int64)
    for level in range(length):
        string = string * SYMBOLS + nearness(x, tree, level).argmax(axis=1)
    return string


def short_codes(x: np.ndarray) -> np.ndarray:
    """Unit rows as whole numbers so small that single precision adds up their products exactly, in any order."""
    return np.rint(x * 4000).astype(np.int16)


def ascent(x: np.ndarray) -> np.ndarray:
    """Place of every symbol in each row's order of nearness: trees x 2 levels x rows x symbols."""
    order = np.stack([[np.argsort(-nearness(x, t, level), axis=1, kind="stable") for level in (0, 1)] for t in range(TREES)])
    return np.argsort(order, axis=-1)


def met_by_step(ranks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many vectors a query has met after each step up: rows x steps.

    The first 128 steps take the second symbols under the query's own first
    one; the others take the remaining first symbols.
    """
    met = np.zeros((ranks.shape[2], STEPS), dtype=np.int64)
    for t in range(TREES):
        first, second = (np.argsort(ranks[t, level], axis=1) for level in (0, 1))
        met[:, :SYMBOLS] += np.take_along_axis(sizes[t][first[:, 0]], second, axis=1)
        met[:, SYMBOLS:] += sizes[t].sum(axis=1)[first[:, 1:]]
    return met.cumsum(axis=1)


def _by_width(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch that have the same number of components, with their unit vectors."""
    rows = vectors.to_pylist()
    widths = np.array([len(v) for v in rows])
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        yield at, unit_rows([rows[i] for i in at])


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector of finite components that aren't all zero: id, vector."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def branch_sizes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Number of vectors under each two-symbol prefix of every tree, for each number of components."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _by_width(batch.column(0)):
                for tree in range(TREES):
                    prefix, n = np.unique(hash_strings(x, tree, 2), return_counts=True)
                    same = np.full(len(prefix), tree), np.full(len(prefix), x.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, prefix, n)], names=["tree", "width", "prefix", "n"])

    found = vectors.select("vector").mapInArrow(count, "tree long, width long, prefix long, n long")
    sizes: dict[int, np.ndarray] = {}
    for tree, width, prefix, n in found.groupBy("tree", "width", "prefix").agg(F.sum("n")).toLocalIterator():
        sizes.setdefault(width, np.zeros((TREES, SYMBOLS, SYMBOLS), np.int64))[tree, prefix // SYMBOLS, prefix % SYMBOLS] = n
    return sizes


def measured_ascent(vectors: DataFrame, queries: DataFrame, sizes: dict[int, np.ndarray], k: int) -> int:
    """How many vectors a query must meet to find most of its ``k`` nearest, from comparing a sample with all."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    texts = sample["id"].astype(str).to_numpy()
    asked = {}
    for width in sizes:
        at = [i for i, v in enumerate(sample["vector"]) if len(v) == width]
        if at:
            x = unit_rows([sample["vector"][i] for i in at])
            asked[width] = (at, x, ascent(x))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for batch in batches:
            ids = np.array(batch.column(0).to_pylist(), dtype=object)
            for rows, x in _by_width(batch.column(1)):
                if x.shape[1] not in asked:
                    continue
                at, q, ranks = asked[x.shape[1]]
                cosine = q @ x.T
                cosine[texts[at][:, None] == ids[rows][None, :]] = -np.inf
                top = np.argsort(-cosine, axis=1)[:, :k]
                strings = [hash_strings(x, t, 2) for t in range(TREES)]
                for j, columns in enumerate(top):
                    steps = []
                    for t, string in enumerate(strings):
                        first, second = (ranks[t, level, j][s] for level, s in ((0, string[columns] // SYMBOLS), (1, string[columns] % SYMBOLS)))
                        steps.append(np.where(first == 0, second, SYMBOLS - 1 + first))
                    found = zip(cosine[j, columns].tolist(), np.min(steps, axis=0).tolist())
                    best[at[j]] = sorted(best.get(at[j], []) + [f for f in found if f[0] > -2], reverse=True)[:k]
        rows = [(i, *f) for i, some in best.items() for f in some]
        columns = zip(*rows) if rows else [[]] * 3
        kinds = pa.int64(), pa.float64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query", "cosine", "step"])

    found = vectors.select(F.col("id").cast("string"), "vector").mapInArrow(nearest, "query long, cosine double, step long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("cosine")))
    steps = found.withColumn("_place", place).where(F.col("_place") <= k).select("query", "step").toPandas()
    needed = []
    for width, (at, _, ranks) in asked.items():
        met = met_by_step(ranks, sizes[width])
        own = {i: j for j, i in enumerate(at)}
        needed += [met[own[q], s - 1] + 1 if s else 0 for q, s in zip(steps["query"], steps["step"]) if q in own]
    return max(LEAST, int(np.quantile(needed, REACH))) if needed else LEAST


def _blocks(sizes: np.ndarray) -> np.ndarray:
    """In how many blocks each first symbol's vectors are dealt, by tree."""
    return -(-sizes.sum(axis=2) // BLOCK)


def forest(vectors: DataFrame, sizes: dict[int, np.ndarray]) -> DataFrame:
    """Every vector's entry in each tree: branch, block, string, id and code."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deal = batch.column(2).to_numpy()
            for rows, x in _by_width(batch.column(1)):
                width = x.shape[1]
                codes = pa.array([c.tobytes() for c in short_codes(x)])
                ids, blocks = batch.column(0).take(pa.array(rows)), _blocks(sizes[width])
                for tree in range(TREES):
                    string = hash_strings(x, tree)
                    first = string // SYMBOLS ** (LENGTH - 1)
                    block = deal[rows] % blocks[tree][first]
                    branch = (width * TREES + tree) * SYMBOLS + first
                    yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (branch, block, string)), ids, codes], names=names)

    names = ["branch", "block", "string", "id", "code"]
    kind = vectors.schema["id"].dataType.simpleString()
    dealt = vectors.select("id", "vector", F.shiftrightunsigned(F.xxhash64("id"), 1).alias("deal"))
    return dealt.mapInArrow(enter, f"branch long, block long, string long, id {kind}, code binary")


def routes(queries: DataFrame, sizes: dict[int, np.ndarray], enough: int) -> DataFrame:
    """Where each query looks: branch, block, string, the range of strings (low, high), dense, id and code.

    ``dense`` is how many vectors of a block a prefix must hold for a longer one to be looked for.
    """
    unit = SYMBOLS ** (LENGTH - 2)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _by_width(batch.column(1)):
                width = x.shape[1]
                ranks, codes = ascent(x), short_codes(x)
                last = (met_by_step(ranks, sizes[width]) < enough).sum(axis=1)[:, None]
                made = []
                for tree in range(TREES):
                    string, blocks = hash_strings(x, tree), _blocks(sizes[width])[tree]
                    own = string // SYMBOLS ** (LENGTH - 1)
                    q, second = np.nonzero((ranks[tree, 1] <= last) & (last < SYMBOLS - 1))
                    low = [(own[q] * SYMBOLS + second) * unit]
                    high, who = [low[0] + unit], [q]
                    q, first = np.nonzero((last >= SYMBOLS - 1) & (SYMBOLS - 1 + ranks[tree, 0] <= last))
                    low.append(first * SYMBOLS * unit)
                    high.append(low[1] + SYMBOLS * unit)
                    who.append(q)
                    low, high, who = (np.concatenate(c) for c in (low, high, who))
                    first = low // (SYMBOLS * unit)
                    times = blocks[first]
                    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    branch = (width * TREES + tree) * SYMBOLS + first
                    dense = DENSE // np.maximum(times, 1)
                    made.append([block, *(np.repeat(c, times) for c in (branch, string[who], low, high, dense, who))])
                block, branch, string, low, high, dense, who = (np.concatenate(c) for c in zip(*made))
                ids = batch.column(0).take(pa.array(rows[who]))
                code = pa.array([c.tobytes() for c in codes]).take(pa.array(who))
                found = (pa.array(c) for c in (branch, block, string, low, high, dense))
                yield pa.RecordBatch.from_arrays([*found, ids, code], names=names)

    names = ["branch", "block", "string", "low", "high", "dense", "id", "code"]
    kind = queries.schema["id"].dataType.simpleString()
    schema = f"branch long, block long, string long, low long, high long, dense long, id {kind}, code binary"
    return queries.select("id", "vector").mapInArrow(route, schema)


def _search(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Best candidates in one block of a branch for the queries that look there."""

    def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
        entries = entries.sort_by([("string", "ascending"), ("id", "ascending")])
        strings = entries.column("string").to_numpy()
        asked, found, scores = [], [], []
        if len(entries) and len(queries):
            codes, wanted = (np.frombuffer(b"".join(t.column("code").to_pylist()), np.int16).reshape(len(t), -1) for t in (entries, queries))
            own, low, high, dense = (queries.column(c).to_numpy() for c in ("string", "low", "high", "dense"))
            # in a dense prefix, the longest one that still holds enough
            for symbols in range(LENGTH - 2, -1, -1):
                unit = SYMBOLS**symbols
                start, end = own // unit * unit, own // unit * unit + unit
                inside = (start >= low) & (end <= high)
                held = np.searchsorted(strings, end) - np.searchsorted(strings, start)
                longer = inside & (held >= dense)
                low, high = np.where(longer, start, low), np.where(longer, end, high)
            for start, end in np.unique(np.stack([low, high], axis=1), axis=0):
                a, b = np.searchsorted(strings, [start, end])
                rows = np.flatnonzero((low == start) & (high == end))
                for some in np.array_split(rows, -(-len(rows) * max(b - a, 1) // 4_000_000)):
                    if b == a:
                        continue
                    score = wanted[some].astype(np.float32) @ codes[a:b].astype(np.float32).T
                    # equal scores go to the entry that stands first
                    key = score.astype(np.float64) * (b - a) - np.arange(b - a)
                    top = np.argpartition(-key, min(most, b - a) - 1, axis=1)[:, :most]
                    asked.append(np.repeat(some, top.shape[1]))
                    found.append(a + top.ravel())
                    scores.append(np.take_along_axis(score, top, axis=1).ravel())
        asked, found = (np.concatenate(c).astype(np.int64) if c else np.empty(0, np.int64) for c in (asked, found))
        return pa.table(
            {
                "query": queries.column("id").combine_chunks().take(pa.array(asked)),
                "id": entries.column("id").combine_chunks().take(pa.array(found)),
                "score": pa.array(np.concatenate(scores).astype(np.int64) if scores else np.empty(0, np.int64)),
            }
        )

    return search


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays in double precision."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 5, *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` by cosine for every row of ``queries``, but for those with the query's id.

    Returns query_id, rank (from 1), the id and score, nearest first, equal
    scores by id.  Rows without an id, and vectors that are null, zero, or hold
    null or non-finite components, take no part.  Vectors are compared with
    those of as many components.  Rows that share an id count as one that has
    several vectors.  An empty table gives no rows.
    """
    kind = df.schema[id_col].dataType.simpleString()
    queries = usable_vectors(queries, id_col, vector_col).dropDuplicates(["id", "vector"]).checkpoint()
    # of equal vectors, only the first ids can be among the nearest
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = usable_vectors(df, id_col, vector_col).withColumn("_place", F.dense_rank().over(copies))
    vectors = vectors.where(F.col("_place") <= k + 1).drop("_place").checkpoint()
    sizes = branch_sizes(vectors)
    none = df.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    if not sizes or queries.isEmpty():
        return none
    queries = queries.where(F.size("vector").isin(*sizes))
    most = SPARE * k
    looks = routes(queries, sizes, measured_ascent(vectors, queries, sizes, k))
    place = ["branch", "block"]
    met = (
        forest(vectors, sizes).groupBy(*place).cogroup(looks.groupBy(*place))
        .applyInArrow(_search(most + 1), f"query {kind}, id {kind}, score long").where("query <> id")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = met.withColumn("_place", F.dense_rank().over(best)).where(F.col("_place") <= most).select("query", "id").distinct()
    exact = (
        near.join(queries.toDF("query", "_asked"), "query")
        .join(vectors, "id")
        .where(F.size("_asked") == F.size("vector"))
        .groupBy("query", "id")
        .agg(F.max(cosine(F.col("_asked"), F.col("vector"))).alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return exact.select(F.col("query").alias("query_id"), rank.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
