"""Merkle manifest of a dataset: one root digest vouches for every row, and a short path proves a single row.

Rows of a group hang in a tree of runs of three under the group's digest, and the groups' digests hang in a tree of
their own.  Within a block of rows each level is a window: the digest of a node sits on its first row, ``lag`` and
``lead`` by the node's width find its siblings, and the first child of a run hashes the parent.  The tops of the blocks
are the rows of the next pass, so a group of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.batches import read_table, settled
from sparkfolio.operators.ordering import with_running_totals

ARITY = 3
#: Levels of one pass; a window then holds ARITY ** LEVELS rows at most.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values written one after the other, each with its length in bytes; null is a dash."""
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add the siblings over so many levels as ``path``, and on the first row of each block its digest as ``top``.

    ``nodes`` has branch, pos (from 0 in each branch), size (nodes of the branch) and digest.
    """
    whole = ARITY ** levels
    rows = nodes.withColumns({"block": F.floor(F.col("pos") / whole), "d0": F.col("digest")})
    block = Window.partitionBy("branch", "block").orderBy("pos")
    for level in range(levels):
        width = ARITY ** level
        own, count, node = F.col(f"d{level}"), F.ceil(F.col("size") / width), F.floor(F.col("pos") / width)
        slot = node % ARITY
        run = F.least(F.lit(ARITY), count - node + slot)
        around = {f"b{k}": F.lag(own, k * width).over(block) for k in range(1, ARITY)}
        around |= {f"a{k}": F.lead(own, k * width).over(block) for k in range(1, ARITY)}
        left = F.concat(*(F.when(slot >= k, F.col(f"b{k}")).otherwise("") for k in range(ARITY - 1, 0, -1)))
        right = F.concat(*(F.when(slot + k < run, F.col(f"a{k}")).otherwise("") for k in range(1, ARITY)))
        rows = rows.withColumns(around).withColumns({
            f"s{level}": F.when(own.isNotNull() & (count > 1), F.struct(left.alias("left"), right.alias("right"))),
            f"d{level + 1}": F.when(own.isNotNull() & (slot == 0), F.when(count > 1, F.sha2(F.concat(own, right), 256)).otherwise(own)),
        }).drop(*around, f"d{level}")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*(F.last(f"s{k}", True).over(so_far) for k in range(levels))))
    return rows.withColumns({"path": path, "top": F.col(f"d{levels}")}).select(*nodes.columns, "block", "path", "top")


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """Add to every node its whole ``path`` and the ``summit`` of its branch; ``largest`` is the largest branch."""
    levels = next((k for k in range(1, LEVELS) if ARITY ** k >= largest), LEVELS)
    climbed = settled(_climb(nodes, levels), "manifest")
    whole = ARITY ** levels
    tops = climbed.where("top is not null").select(
        "branch", F.col("block").alias("pos"), F.ceil(F.col("size") / whole).alias("size"), F.col("top").alias("digest"))
    if largest > whole:
        above = _paths(tops, -(-largest // whole))
    else:
        above = tops.select("branch", "pos", F.array().cast(PATH).alias("path"), F.col("digest").alias("summit"))
    above = above.select("branch", F.col("pos").alias("block"), F.col("path").alias("rest"), "summit")
    return (climbed.join(above, ["branch", "block"])
            .select(*nodes.columns, F.concat("path", "rest").alias("path"), "summit"))


def merkle_paths(rows: DataFrame, order: list[str]) -> DataFrame:
    """Build a tree over the rows of each ``branch`` in the given order of rows.

    ``rows`` has branch (a non-null string) and digest.  Added are ``path``, the texts left and right of the row's own
    digest on every level up, and ``summit``, the digest of the whole branch.  A branch of one row has no levels.
    """
    counted = with_running_totals(rows.withColumn("one", F.lit(1)), ["branch", *order], {"before": "one"}).drop("one")
    counted = settled(counted, "ordered")
    branches = counted.groupBy("branch").agg(F.min("before").alias("first"), F.count("*").alias("size"))
    branches = settled(branches, "branches")
    largest = branches.agg(F.max("size")).first()[0] or 0
    nodes = counted.join(branches, "branch").withColumn("pos", F.col("before") - F.col("first")).drop("before", "first")
    return _paths(nodes, largest).drop("pos", "size")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def build_manifest(rows: DataFrame, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a ``leaf`` digest.

    Leaves of a group ascend by ``key`` (null first), equal keys by their digests; groups ascend bytewise, the null
    group first.  ``path`` leads through the subroot to the root.  Equal rows have equal leaves and may swap places.
    """
    added = ["subroot", "root", "path"]
    # an empty branch name stands for null, so that it comes first and differs from an empty group name
    named = rows.drop(*added).withColumns({
        "branch": F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")), "digest": F.col("leaf")})
    below = settled(merkle_paths(named, [key, "digest"]), "leaves")
    groups = below.groupBy(F.col("branch").alias("name")).agg(F.first("summit").alias("digest")).withColumn("branch", F.lit(""))
    above = settled(merkle_paths(groups, ["name"]), "groups").select(
        F.col("name").alias("branch"), F.col("path").alias("rest"), F.col("summit").alias("root"))
    return (below.join(above, "branch").withColumns({"path": F.concat("path", "rest"), "subroot": F.col("summit")})
            .drop("branch", "digest", "summit", "rest"))


def tamper_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of ``documents``, checked after the line breaks of half of the texts are gone."""
    docs = read_table(spark, base_dir, "documents")
    spoiled = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest_of(*map(F.col, FIELDS)).alias("leaf"),
                         digest_of(*map(F.col, FIELDS[:-1]), spoiled).alias("found"))
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return (build_manifest(leaves).withColumn("folded_root", folded(F.col("found"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
