"""From raw documents to token ids, one stage after the other.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of input tables.  What a stage returns is written as
Parquet and read again, so a later failure repeats one stage only: a run that
is given the folder of an earlier one goes on after the last finished stage.

All stages read NULL texts as empty, keep empty texts, and return an empty
table for an empty one.  Columns beyond doc_id and text are passed on as they
are, whatever their names, up to the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import byte_bpe, decontaminate, exact_dedup, ngram_join, toxicity
from bizlens.llm.texts import limit_batches
from bizlens.session import find_paths, run_folder
from bizlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.  Repeated rows are
    judged alike; texts without any term of the lexicon are never rejected."""
    return docs.where(toxicity.toxicity(F.col("text"), toxicity.train(spark, sf_dir)) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space:
    the longest, of equally long ones that with the smallest id.  Of repeated
    rows one stays, and so does one of all empty texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts, that with the smallest id.
    Empty texts resemble nothing and stay."""
    return ngram_join.drop_near_duplicates(docs)


def drop_test_material(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; all, if that is empty."""
    limit_batches(spark)
    return decontaminate.drop_contaminated(docs, decontaminate.TestItems(read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; an empty text has none."""
    limit_batches(spark)
    return byte_bpe.encode_documents(docs, byte_bpe.default_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_test_material),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table: doc_id and token ids of every
    document that is kept.

    Stage results go to ``folder``, by default a new one under
    ``spark.checkpoint.dir``.  Stages that finished there before aren't
    repeated, so give a folder again only for the same input.
    """
    folder = folder or run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        finished = find_paths(spark, f"{folder}/{name}-*/_SUCCESS")
        if finished:
            result = finished[0].removesuffix("/_SUCCESS")
        else:
            result = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(result)
        docs = spark.read.parquet(result)
    return docs
