"""Transaction-monitoring analyses against their DuckDB statements."""

import os

import pytest

from bizlens.plans import monitoring as mo
from tests.oracle import assert_same

CASES = [
    (mo.aml_consolidated_view, mo.AML_CONSOLIDATED_VIEW_SQL),
    (mo.aml_kyc_flags, mo.AML_KYC_FLAGS_SQL),
    (mo.aml_weekly_mis, mo.AML_WEEKLY_MIS_SQL),
    (mo.aml_monthly_mis, mo.AML_MONTHLY_MIS_SQL),
    (mo.aml_alert_scorecard, mo.AML_ALERT_SCORECARD_SQL),
    (mo.aml_structuring_detection, mo.AML_STRUCTURING_DETECTION_SQL),
    (mo.aml_orphan_alerts, mo.AML_ORPHAN_ALERTS_SQL),
    (mo.aml_duplicate_alerts, mo.AML_DUPLICATE_ALERTS_SQL),
    (mo.aml_monitoring_kpis, mo.AML_MONITORING_KPIS_SQL),
    (mo.aml_monitoring_report_job, mo.AML_MONITORING_REPORT_JOB_SQL),
    (mo.aml_alert_aging, mo.AML_ALERT_AGING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd", "sf0.01"])
def test_matches_sql(spark, query, sql, where):
    d = os.path.join(os.environ["TEST_DATA_DIR"], where)
    assert_same(query(spark, d), d, sql)


def test_structuring_fixture(spark):
    # made-up customers: A has four qualifying cash amounts in seven days,
    # B four spread over eight days, C three plus one of the wrong channel
    rows = [("t1", "A", "2025-01-01", 9500.0, "Cash"), ("t2", "A", "2025-01-03", 9100.0, "Wire"),
            ("t3", "A", "2025-01-07", 9999.99, "Cash"), ("t4", "A", "2025-01-07", 9000.0, "Cash"),
            ("t5", "A", "2025-03-01", 9200.0, "Cash"),
            ("u1", "B", "2025-01-01", 9500.0, "Cash"), ("u2", "B", "2025-01-03", 9500.0, "Cash"),
            ("u3", "B", "2025-01-05", 9500.0, "Cash"), ("u4", "B", "2025-01-08", 9500.0, "Cash"),
            ("v1", "C", "2025-01-01", 9500.0, "Cash"), ("v2", "C", "2025-01-02", 9500.0, "Cash"),
            ("v3", "C", "2025-01-03", 10000.0, "Cash"), ("v4", "C", "2025-01-03", 9500.0, "Card")]
    df = spark.createDataFrame(rows, "Transaction_ID string, Customer_ID string, d string, "
                                     "Amount double, Channel string").selectExpr(
        "Transaction_ID", "Customer_ID", "to_date(d) AS Date", "Amount", "Channel")
    got = [tuple(r) for r in mo.detect_structuring(df).collect()]
    import datetime as dt
    assert got == [("A", dt.date(2025, 1, 1), 4, 37599.99, 5)]
