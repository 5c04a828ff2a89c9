"""A Merkle manifest of a table: one root digest, and a proof for every row.

Each row is a leaf.  The leaves of a group (a document's source) form a tree in
which up to 16 consecutive nodes have a common parent, and the groups' top
digests form a tree of their own, whose top is the root.

Only every second level is stored.  The nodes between are worked out again from
the stored ones below them when proofs are extracted: a stored node and its up
to 256 stored descendants make one row, in which the level between is rebuilt,
used and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.llm.places import group_key, number_within

#: Children of a node, and levels from one that is stored to the next.
WIDTH, STRIDE = 16, 2
FAMILY = WIDTH**STRIDE
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; null as "-"."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _joined(digests: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _parents(digests: Column) -> Column:
    """Digests of the nodes one level up from a family's nodes, which start at a multiple of 16."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(digests) / WIDTH).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(_joined(digests, run * WIDTH + 1, F.lit(WIDTH)), 256))


def _families(nodes: DataFrame, steps: int, *more: str) -> DataFrame:
    """The nodes of a stored level by their ancestor in the next stored one.

    ``_level0`` has a family's digests, ``_level1`` and on those of the
    ``steps`` levels above, worked out again.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *more)))
    family = F.call_function("div", "place", F.lit(FAMILY)).alias("family")
    families = nodes.groupBy("tree", family).agg(F.max("n").alias("n"), members.alias("members"))
    families = families.withColumn("_level0", F.col("members.digest"))
    for k in range(steps):
        families = families.withColumn(f"_level{k + 1}", _parents(F.col(f"_level{k}")))
    return families


def _next_level(nodes: DataFrame) -> DataFrame:
    """The stored level above this one, for the trees that go on."""
    # a tree of at most 16 nodes ends one level up
    top = F.when(F.col("n") <= WIDTH, F.get("_level1", F.lit(0))).otherwise(F.get("_level2", F.lit(0)))
    return _families(nodes.where("n > 1"), STRIDE).select(
        "tree", F.col("family").alias("place"), F.ceil(F.col("n") / FAMILY).alias("n"), top.alias("digest")
    )


def _grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Write the leaves and every second level above them, up to the top of the tallest tree."""
    levels, nodes = [], leaves
    while True:
        path = f"{folder}/level-{STRIDE * len(levels)}"
        nodes.write.parquet(path)
        levels.append(leaves.sparkSession.read.parquet(path))
        if levels[-1].where("n > 1").isEmpty():
            return levels
        nodes = _next_level(levels[-1])


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Top digest of every tree and the place in ``levels`` of the one it stands in."""
    found = [nodes.where("n = 1").select("tree", "digest", F.lit(i).alias("level")) for i, nodes in enumerate(levels)]
    return reduce(DataFrame.union, found)


def _siblings(i: Column) -> Column:
    """What stands before and after the ancestors of a family's node ``i``, for each level below the next stored one."""
    steps = []
    for k in range(STRIDE):
        at = F.call_function("div", i, F.lit(WIDTH**k)).cast("int")
        start, level = at - at % WIDTH, F.col(f"_level{k}")
        beside = F.struct(
            _joined(level, start + 1, at - start).alias("before"),
            _joined(level, at + 2, start + WIDTH - 1 - at).alias("after"),
        )
        steps.append(F.when(F.col("n") > WIDTH**k, F.array(beside)).otherwise(F.array().cast(PROOF)))
    return F.concat(*steps)


def _descend(levels: list[DataFrame], tops: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Proof of every leaf, from the proofs of the trees' tops (tree, level, proof and the ``carried`` columns)."""
    above = None
    for i in reversed(range(len(levels))):
        parents = tops.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("family"), "proof", *carried)
        if above is not None:
            parents = parents.unionByName(above.withColumnRenamed("place", "family").drop("digest"))
        more = ["row"] if i == 0 else []
        nodes = F.transform("members", lambda m, at: F.struct(*(m[c].alias(c) for c in ("place", "digest", *more)), _siblings(at).alias("own")))
        above = (
            _families(levels[i], STRIDE - 1, *more)
            .select("tree", "family", nodes.alias("_nodes"))
            .join(parents, ["tree", "family"])
            .select("tree", F.explode("_nodes").alias("_node"), "proof", *carried)
            .select("tree", *(f"_node.{c}" for c in ("place", "digest", *more)), F.concat("_node.own", "proof").alias("proof"), *carried)
        )
    return above


def build_manifest(
    df: DataFrame, folder: str, digest: Column, *, tree_col: str = "source", id_col: str = "doc_id", keep: Sequence[str] = ()
) -> None:
    """Write the manifest of ``df`` into a new ``folder``.

    ``digest`` is each row's digest (see :func:`row_digest`).  A group's leaves
    stand in the order of their id, rows that share an id in that of their
    digest.  Rows without a group form one of their own, which comes first, and
    rows without an id come first in theirs.  ``keep`` names columns to store
    with the leaves, for example digests to be checked against the manifest.
    """
    row = F.struct(F.col(f"`{id_col}`"), *(F.col(f"`{c}`") for c in keep if c != id_col))
    leaves = df.select(group_key(F.col(f"`{tree_col}`")).alias("tree"), digest.alias("digest"), row.alias("row"))
    leaves = number_within(leaves, "tree", [F.col("row").getField(id_col), F.col("digest")])
    tops = _tops(_grow(leaves, f"{folder}/rows"))
    tops = tops.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("name"), "level").alias("row"))
    _grow(number_within(tops, "tree", ["row"]), f"{folder}/groups")


def _stored(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The levels of one part of a manifest, from the leaves up."""
    levels = [spark.read.parquet(f"{folder}/level-0")]
    while not levels[-1].where("n > 1").isEmpty():
        levels.append(spark.read.parquet(f"{folder}/level-{STRIDE * len(levels)}"))
    return levels


def extract_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's proof from a manifest.

    Returns ``row`` (the id and the columns kept with it), leaf, subroot (the
    top of its group), root and proof: for each level from the leaf to the root
    the digests of the node's siblings, as the text before and after its own.
    An empty table's manifest has no rows.
    """
    groups = _stored(spark, f"{folder}/groups")
    top = _tops(groups).select("tree", "level", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    of_groups = _descend(groups, top, ["root"]).select(
        F.col("row.name").alias("tree"), "row.level", "proof", F.col("digest").alias("subroot"), "root"
    )
    return _descend(_stored(spark, f"{folder}/rows"), of_groups, ["subroot", "root"]).select(
        "row", F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests, level by level from the left."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
