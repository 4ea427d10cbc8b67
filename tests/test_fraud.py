"""Payment fraud analyses against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from bizlens.plans import fraud as fr
from tests.oracle import assert_same, duck

CASES = [
    (fr.fraud_rate_by_segment, fr.FRAUD_RATE_BY_SEGMENT_SQL),
    (fr.fraud_new_receiver_odds, fr.FRAUD_NEW_RECEIVER_ODDS_SQL),
    (fr.fraud_amount_bands, fr.FRAUD_AMOUNT_BANDS_SQL),
    (fr.fraud_amount_histogram, fr.FRAUD_AMOUNT_HISTOGRAM_SQL),
    (fr.fraud_monthly_trend, fr.FRAUD_MONTHLY_TREND_SQL),
    (fr.fraud_risky_corridors, fr.FRAUD_RISKY_CORRIDORS_SQL),
    (fr.fraud_type_rollup, fr.FRAUD_TYPE_ROLLUP_SQL),
    (fr.fraud_retry_patterns, fr.FRAUD_RETRY_PATTERNS_SQL),
    (fr.fraud_rolling_rate, fr.FRAUD_ROLLING_RATE_SQL),
    (fr.fraud_risk_heatmap, fr.FRAUD_RISK_HEATMAP_SQL),
    (fr.fraud_rule_backtest, fr.FRAUD_RULE_BACKTEST_SQL),
    (fr.fraud_segment_share, fr.FRAUD_SEGMENT_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, query, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(query(spark, odd), odd, sql)


def test_ingest_is_idempotent_and_merges(spark, sf_small):
    import tempfile
    from bizlens.sources import read_table
    target = tempfile.mkdtemp(prefix="ingest-") + "/payments"
    first = fr.payments_ingest_job(spark, sf_small, target).count()
    again = fr.payments_ingest_job(spark, sf_small, target)
    raw = read_table(spark, sf_small, "payments")
    assert first == again.count() == raw.select("transaction_id").distinct().count()
    # an overlapping batch (a slice of the same rows) adds nothing
    fr.ingest_payments(spark, raw.limit(500), target)
    assert spark.read.parquet(target).count() == first
    stored = spark.read.parquet(target)
    statuses = {r.transaction_status for r in stored.select("transaction_status").distinct().collect()}
    assert all(s == s.strip().upper() for s in statuses)


def test_seeded_sample_ignores_partitioning(spark, sf_small):
    a = {r.transaction_id for r in fr.payments_seeded_sample(spark, sf_small, n=50).collect()}
    raw = fr.payments_once(spark, sf_small, ["timestamp", "sender_id", "receiver_id", "amount", "is_fraud",
                                             "fraud_type", "transaction_status"]).repartition(7)
    b = {r.transaction_id for r in fr.seeded_sample(raw, "transaction_id", 50, 42).collect()}
    c = {r.transaction_id for r in fr.seeded_sample(raw, "transaction_id", 50, 43).collect()}
    assert a == b and len(a) == 50 and a != c


def test_quantile_sketch_within_rank_bound(spark, sf_mid):
    import math
    got = {(r.transaction_type, r.is_fraud): r for r in fr.payment_amount_quantiles_approx(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, "SELECT transaction_type, is_fraud, list(amount ORDER BY amount) "
                           "FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL")
    for t, f, amounts in rows:
        r = got[(t, f)]
        n = len(amounts)
        assert r.txns == n
        for p, v in zip([0.25, 0.5, 0.75, 0.9, 0.99], [r.p25, r.p50, r.p75, r.p90, r.p99]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
        assert r.p25 <= r.p50 <= r.p75 <= r.p90 <= r.p99
