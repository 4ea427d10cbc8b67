"""Fraud rings: accounts tied together by fraudulent payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.graph import connected_components
from bizlens.plans.fraud import payments_once
from bizlens.session import run_folder
from bizlens.sources import write_table


def fraud_links(payments: DataFrame) -> DataFrame:
    """The fraudulent payments from person to person."""
    return payments.where("is_fraud = 1 AND transaction_type = 'P2P'")


def ring_summary(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Size, payments, amount and time of each ring.

    Payments are summed by sender before they meet the ``accounts``
    (account, ring_id), so a busy account is one row there."""
    sent = links.groupBy(F.col("sender_id").alias("account")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return accounts.join(sent, "account", "left").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("payments").alias("payments"), F.sum("amount").alias("amount"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def fraud_ring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per ring of accounts that fraudulent payments join, directly or
    through others.  Publishes every account with its ring as ``accounts``
    under ``out_dir``.  A ring is named after its smallest account."""
    links = fraud_links(payments_once(spark, data_dir, [
        "sender_id", "receiver_id", "amount", "timestamp", "is_fraud", "transaction_type"]))
    path = f"{out_dir or run_folder(spark, 'rings')}/accounts"
    write_table(connected_components(links, "sender_id", "receiver_id").toDF("account", "ring_id"), path)
    return ring_summary(links, spark.read.schema("account string, ring_id string").parquet(path))
