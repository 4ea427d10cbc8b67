"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of a tree for each group, and the groups' own digests are
the leaves of a tree above them.  Every node is labelled with the interval of
leaf ranks that it covers, so containment tells ancestors: nodes of one level
meet the level above in the bucket that their interval falls into, and what
is left of a parent's interval without a child's own is the child's siblings.

A row's proof is the digests of all siblings on its way up.  With it and the
root, anybody can check the row without the rest of the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.texts import settle, sized

FANOUT = 3


def joint_digest(*parts: Column) -> Column:
    """SHA-256, as hexadecimal text, of the parts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value with its length in bytes, or ``-`` for
    NULL, so that different rows never read the same."""
    values = (F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns)
    return joint_digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                          for v in values))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, id, digest, row) with ``lo`` and ``hi``, their rank in the
    tree by id, and ``leaves``, the size of the tree.

    All trees are sorted together over all tasks, so a tree may hold any share
    of the rows.  Leaves with equal ids are ordered by digest.
    """
    order = ["tree", "id", "digest", "at"]
    ordered = settle(leaves.withColumn("at", F.monotonically_increasing_id())
                     .repartitionByRange(*order).sortWithinPartitions(*order)
                     .drop("at", "id").withColumn("place", F.monotonically_increasing_id())
                     .withColumn("task", F.shiftright("place", 33)))
    pieces = ordered.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    pieces = settle(pieces.select(
        "tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("leaves")))
    rank = F.col("place") + F.col("shift")
    return (ordered.join(sized(pieces), ["tree", "task"])
            .select("tree", "leaves", rank.alias("lo"), rank.alias("hi"), "digest", "row"))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The levels above numbered leaves, lowest first: nodes (tree, leaves, lo,
    hi, digest) with ``run``, the nodes below that their interval contains."""
    levels, width = [], 1
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while width < largest:
        below = leaves if width == 1 else levels[-1].drop("run")
        inner = [c for c in below.columns if c not in ("tree", "leaves")]
        width *= FANOUT
        levels.append(settle(
            below.where(F.col("leaves") > width // FANOUT)
            .groupBy("tree", "leaves", F.expr(f"lo div {width}").alias("bucket"))
            .agg(F.array_sort(F.collect_list(F.struct(*inner))).alias("run"))
            .select("tree", "leaves", F.col("run")[0]["lo"].alias("lo"), F.element_at("run", -1)["hi"].alias("hi"),
                    joint_digest(F.array_join("run.digest", "")).alias("digest"), "run")))
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The topmost node of each tree: the one whose interval is all of it."""
    tops = leaves.select("tree", "leaves", "lo", "hi", "digest")
    for level in levels:
        tops = tops.unionByName(level.select(*tops.columns))
    return settle(tops.where(F.col("hi") - F.col("lo") + 1 == F.col("leaves")))


def _proven(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaf rows with the ``path`` to the root and their tree's ``top`` digest.

    ``tops`` has tree, leaves, top, and the path of each tree's topmost node.
    Every node hands its path to the nodes that it contains; a tree's topmost
    node enters at the level where it stands.
    """
    known = None
    for k in range(len(levels), 0, -1):
        width = FANOUT ** k
        entering = (tops.where((F.col("leaves") <= width) & (F.col("leaves") > width // FANOUT))
                    .select("tree", F.lit(0).cast("long").alias("lo"), "top", "path"))
        known = entering if known is None else known.unionByName(entering)
        digests = lambda siblings: F.array_join(F.transform(siblings, lambda s: s["digest"]), "")
        node = F.col("node")
        step = F.struct(digests(F.filter("run", lambda s: s["hi"] < node["lo"])).alias("before"),
                        digests(F.filter("run", lambda s: s["lo"] > node["hi"])).alias("after"))
        known = (levels[k - 1].select("tree", "lo", "run").join(known, ["tree", "lo"])
                 .select("tree", "top", "path", "run", F.explode("run").alias("node"))
                 .select("tree", node["lo"].alias("lo"), "top", F.concat(F.array(step), "path").alias("path"),
                         *([node["digest"].alias("digest"), node["row"].alias("row")] if k == 1 else [])))
    alone = leaves.where("leaves = 1").join(tops.select("tree", "top", "path"), "tree").select(
        "tree", "lo", "top", "path", "digest", "row")
    return (alone if known is None else known.unionByName(alone)).drop("lo")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, digest, lambda own, step: joint_digest(step["before"], own, step["after"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the row up."""
    return joint_digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def prove_rows(rows: DataFrame, fields: list[str], id_col: str, group_col: str,
               carry: dict[str, Column] | None = None) -> DataFrame:
    """A proof for each row of ``rows``.

    In each group, rows ascend by id; every three consecutive nodes of a level,
    or what is left of them at its end, have a node above them, up to a single
    one.  The groups, in the order of their names as bytes and NULL first, form
    the upper tree alike.

    Returns the id, the columns of ``carry``, ``leaf`` (digest of ``fields``),
    ``subroot`` (of the group), ``root``, and ``path``: for each level from the
    row up, the siblings' digests ``before`` and ``after`` it.  NULL counts as
    a value of its own in every field and as the smallest id.  Repeated rows
    are leaves of their own.  An empty table has no rows and no root.
    """
    kept = F.struct(F.col(id_col).alias("id"), *(c.alias(f"carry_{name}") for name, c in (carry or {}).items()))
    # a prefix tells a group without name from one with an empty name, and sorts it first
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*fields).alias("digest"),
                                   kept.alias("row")))
    levels = _grown(leaves)
    groups = _numbered(_tops(leaves, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct("tree", "leaves").alias("row")))
    upper = _grown(groups)
    root = _tops(groups, upper)
    digest = (root.first() or {"digest": None})["digest"]
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    tops = settle(_proven(groups, upper, root.select("tree", "leaves", F.col("digest").alias("top"), no_steps.alias("path")))
                  .select("row.*", F.col("digest").alias("top"), "path"))
    return _proven(leaves, levels, tops).select(
        F.col("row.id").alias(id_col), *(F.col(f"row.carry_{name}").alias(name) for name in carry or {}),
        F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(digest).alias("root"), "path")
