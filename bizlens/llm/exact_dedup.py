"""Exact de-duplication by progressive refinement.

Texts that are equal apart from white space have the same length, the same
beginning and the same hash.  Texts are grouped by length, the groups with
company by the hash of the text's beginning, and only texts that still have
company have their whole content hashed.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import is_small, settle, sized, unused_names, whole
from bizlens.sources.tables import read_table

def squeezed(text: str | Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(whole(text), r"[\x20\x09-\x0D]", "")


def digest_of(text: str | Column) -> Column:
    """Hash of the squeezed text: equal for equal texts only."""
    return F.sha2(squeezed(text).cast("binary"), 256)


def _crowded_beginnings(docs: DataFrame, text_col: str, head_chars: int) -> DataFrame:
    """Lengths and beginnings (by 64-bit hash) that several texts share.

    One pass reads two numbers of each text.  Beginnings are only compared
    among texts whose length has company.
    """
    body = squeezed(text_col)
    ready = settle(docs.select(F.length(body).alias("length"), F.xxhash64(F.substring(body, 1, head_chars)).alias("head")))
    several = lambda rows, *keys: rows.groupBy(*keys).count().where("count > 1").select(*keys)
    lengths = several(ready, "length")  # no more than the longest text has characters
    return settle(several(ready.join(sized(lengths), "length", "left_semi"), "length", "head"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     head_chars: int = 64, digest_all: bool = False) -> DataFrame:
    """Find rows with equal texts and the row of each group that stays.

    Returns one row per row of ``docs``: the id, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.  ``digest`` is NULL for a text that the
    refinement proved unique without hashing it whole; ``digest_all`` hashes
    those too, for callers that publish the digest.  The longest original
    stays, then the one with the smallest id (a NULL id last); of rows that
    are equal in all this, exactly one stays.  NULL texts count as empty.
    Other columns of ``docs`` aren't read.
    """
    shared = _crowded_beginnings(docs, text_col, head_chars).withColumn("crowded", F.lit(True))
    ready = docs.select(F.col(id_col).alias("id"), F.length(whole(text_col)).alias("chars"),
                        squeezed(text_col).alias("body"))
    if is_small(shared):
        ready = ready.withColumn("length", F.length("body")).withColumn(
            "head", F.xxhash64(F.substring("body", 1, head_chars))).join(F.broadcast(shared), ["length", "head"], "left")
    else:  # to hash every text is cheaper than to shuffle the texts for the sake of this join
        ready = ready.withColumn("crowded", F.lit(True))
    sha = F.sha2(F.col("body").cast("binary"), 256)
    rows = settle(ready.select("id", "chars", F.monotonically_increasing_id().alias("row"), "crowded",
                               sha.alias("digest") if digest_all else F.when(F.col("crowded"), sha).alias("digest")))
    order = F.struct((-F.col("chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id", "row")
    groups = settle(rows.where("crowded").groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("size"))
                    .where("size > 1"))
    # a text without digest has no group; its row number spreads such rows over all tasks
    key = F.coalesce("digest", F.col("row").cast("string"))
    return (rows.withColumn("key", key).join(sized(groups.withColumnRenamed("digest", "key")), "key", "left")
            .select(F.col("id").alias(id_col), "digest",
                    F.when(F.col("size") > 1, F.col("best.id")).otherwise(F.col("id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows whose id occurs once are filtered by id alone.  Rows that share an
    id are told apart by the digest of their text.  NULL counts as the empty
    text; an empty table stays empty.
    """
    other_id, text = unused_names(docs, "other_id", "squeezed_text")
    found = settle(exact_duplicates(docs, id_col, text_col).select(F.col(id_col).alias(other_id), "digest", "kept"))
    ids = found.groupBy(other_id).agg(F.count("*").alias("rows"), F.min("kept").alias("all_kept"))
    special = settle(ids.where("rows > 1 OR NOT all_kept"))
    same_id = docs[id_col].eqNullSafe(F.col(other_id))
    single = docs.join(sized(special.select(other_id)), same_id, "left_anti")
    shared = docs.join(sized(special.where("rows > 1").select(other_id)), same_id, "left_semi").withColumn(
        text, digest_of(text_col))
    gone = (found.where("digest IS NOT NULL").groupBy(other_id, F.col("digest").alias(f"{text}_gone"))
            .agg(F.max("kept").alias(f"{text}_stays")).where(~F.col(f"{text}_stays")))
    shared = shared.join(gone, same_id & (F.col(text) == F.col(f"{text}_gone")), "left_anti")
    one_each = shared.groupBy(text).agg(
        F.max_by(F.struct(*(docs[c] for c in docs.columns)), F.length(whole(docs[text_col]))).alias(f"{text}_row"))
    return single.unionByName(one_each.select(f"{text}_row.*"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), digest_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
