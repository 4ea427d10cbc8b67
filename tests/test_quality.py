"""Data-quality validation against its DuckDB statements and fixtures."""

import os

import pytest
from pyspark.sql import functions as F

from bizlens.plans import quality as q
from tests.oracle import assert_same

CASES = [
    (q.dq_validation_clean, q.DQ_VALIDATION_JOB_SQL),
    (q.dq_profile, q.DQ_PROFILE_SQL),
    (q.dq_scorecard, q.DQ_SCORECARD_SQL),
    (q.dq_audit_log, q.DQ_AUDIT_LOG_SQL),
    (q.dq_near_duplicates, q.DQ_NEAR_DUPLICATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, where):
    d = os.path.join(os.environ["TEST_DATA_DIR"], where)
    assert_same(query(spark, d), d, sql)


def test_date_and_channel_rules(spark):
    # made-up raw values in every accepted and rejected shape
    vals = [("2025-07-05", "2025-07-05"), ("05/07/2025", "2025-07-05"), ("07-05-2025", "2025-07-05"),
            ("05-Jul-2025", "2025-07-05"), ("July 05, 2025", "2025-07-05"),
            ("05-JULY-2025", "2025-07-05"), (" 2025-07-05 ", "2025-07-05"),
            ("31/02/2025", "31/02/2025"), ("yesterday", "yesterday"), ("", ""), (None, None)]
    df = spark.createDataFrame(vals, "raw string, want string")
    got = df.select(q.standard_date(F.col("raw")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got
    chans = [("UPI", "UPI"), ("u p i", "UPI"), ("n.e.f.t.", "NEFT"), ("netbanking", "Net Banking"),
             ("NET BANKING", "Net Banking"), ("Net-Banking", "Net-Banking"), ("card.", "Card"),
             (None, None), ("Wallet", "Wallet")]
    df = spark.createDataFrame(chans, "raw string, want string")
    got = df.select(q.canonical_channel(F.col("raw")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_validation_job_publishes_and_reruns(spark, sf_small):
    import tempfile
    out = tempfile.mkdtemp(prefix="dq-job-")
    first = q.dq_validation_job(spark, sf_small, out).count()
    again = q.dq_validation_job(spark, sf_small, out).count()
    assert first == again == q.dq_validation_clean(spark, sf_small).count()
    audit = spark.read.parquet(out + "/audit_log").orderBy("rule_no").collect()
    assert [r.rule_no for r in audit] == list(range(1, 8))
    assert audit[0].after_count == first
