"""Explicit schemas for the raw tables and the readers and writers around them.

Every job reads its inputs with a declared schema, so a file that drifts
fails at the scan instead of producing silently different types, and the
Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # instant-payment attempts
    "payments": _schema(
        ("transaction_id", S), ("timestamp", TS), ("sender_id", S),
        ("receiver_id", S), ("sender_city", S), ("receiver_city", S),
        ("amount", D), ("transaction_type", S), ("upi_app", S),
        ("time_of_day", S), ("device_type", S), ("is_new_receiver", I),
        ("is_fraud", I), ("fraud_type", S), ("transaction_status", S)),
    # A/B test exposures
    "exposures": _schema(
        ("user_id", S), ("experiment_id", S), ("experiment_name", S),
        ("variant", S), ("channel", S), ("exposure_month", S),
        ("clicked", I), ("converted", I), ("revenue", D)),
    # bank customer master with KYC answers
    "risk_profiles": _schema(
        ("Customer_ID", S), ("Risk_Rating", S), ("KYC_Status", S),
        ("Account_Age_Months", I), ("Customer_Segment", S)),
    # transactions under anti-money-laundering monitoring
    "aml_transactions": _schema(
        ("Transaction_ID", S), ("Customer_ID", S), ("Date", DT),
        ("Amount", D), ("Channel", S), ("Country", S),
        ("Merchant_Category", S)),
    "alerts": _schema(
        ("Alert_ID", S), ("Transaction_ID", S), ("Alert_Type", S),
        ("Alert_Date", DT), ("Status", S), ("Resolution_Time_Days", I)),
    # raw extract before validation: every column as delivered
    "dq_transactions": _schema(
        ("Transaction_ID", S), ("Customer_ID", S), ("Date", S),
        ("Amount", D), ("Channel", S), ("Category", S), ("Region", S),
        ("Transaction_Status", S), ("Reference_ID", S)),
    "user_activity": _schema(
        ("user_id", S), ("age", I), ("signup_date", DT),
        ("transaction_date", DT), ("transaction_type", S),
        ("amount_inr", D), ("status", S), ("feature_used", S),
        ("app_session_length", D)),
    "web_events": _schema(
        ("visit_id", S), ("cookie_id", S), ("page_id", I),
        ("event_type", I), ("sequence_number", I), ("event_time", TS)),
    "page_catalog": _schema(
        ("page_id", I), ("page_name", S), ("product_category", S),
        ("product_id", I)),
    "subscriptions": _schema(
        ("customer_id", L), ("plan_id", I), ("start_date", DT)),
    "bank_txns": _schema(
        ("customer_id", L), ("txn_date", DT), ("txn_type", S),
        ("txn_amount", I)),
    "tickets": _schema(
        ("Ticket_ID", S), ("Date", DT), ("Category", S), ("Priority", S),
        ("Assigned_Agent", S), ("Resolution_Time_Hrs", D), ("Status", S),
        ("CSAT_Score", I), ("SLA_Target_Hrs", I), ("SLA_Met", S)),
    # pizza orders with the runner's record as typed
    "pizza_orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_time", TS),
        ("pizzas", T.ArrayType(_schema(
            ("pizza_name", S), ("recipe", S), ("exclusions", S), ("extras", S)))),
        ("runner_id", L), ("runner_since", DT), ("pickup_time", S),
        ("distance", S), ("duration", S), ("cancellation", S), ("rating", I)),
    "weekly_sales": _schema(
        ("week_date", S), ("outlet_id", L), ("region", S), ("platform", S),
        ("segment", S), ("customer_type", S), ("transactions", I), ("sales", L)),
    "salary_survey": _schema(
        ("employee_id", S), ("gender", S), ("age", I), ("city", S),
        ("company_type", S), ("industry", S), ("job_role", S),
        ("experience_years", I), ("education", S), ("remote_work", S),
        ("base_salary", D), ("bonus", D), ("total_pay", D)),
    "listing_pages": _schema(("page_id", L), ("platform", S), ("html", S)),
    # star-schema tables used as stand-ins by several domains
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I),
        ("c_acctbal", D), ("c_mktsegment", S)),
    "supplier": _schema(
        ("s_suppkey", L), ("s_name", S), ("s_nationkey", I),
        ("s_acctbal", D)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S),
        ("p_size", I), ("p_retailprice", D)),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
        ("o_totalprice", D), ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
        ("l_linenumber", I), ("l_quantity", D), ("l_extendedprice", D),
        ("l_discount", D), ("l_tax", D), ("l_returnflag", S),
        ("l_linestatus", S), ("l_shipdate", TS)),
    "events": _schema(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S),
        ("value", D), ("props", S)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S),
        ("n_chars", L)),
    "labels": _schema(("doc_id", L), ("quality", I), ("toxic", I)),
    "benchmark": _schema(("item_id", L), ("text", S)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "conversations": _schema(
        ("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                keep_other_partitions: bool = False) -> None:
    """Write ``df`` as Parquet in place of what ``path`` holds.

    With ``keep_other_partitions`` only the partitions present in ``df`` are
    replaced, so a late batch leaves the others alone.  The session's own
    overwrite setting makes no difference."""
    w = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
