"""App funnel analyses against their DuckDB statements."""

import os

import pytest

from bizlens.plans import funnel as fu
from tests.oracle import assert_same

CASES = [
    (fu.funnel_user_summary, fu.FUNNEL_REPORT_JOB_SQL),
    (fu.funnel_activation, fu.FUNNEL_ACTIVATION_SQL),
    (fu.funnel_failure_rates, fu.FUNNEL_FAILURE_RATES_SQL),
    (fu.funnel_first_vs_repeat, fu.FUNNEL_FIRST_VS_REPEAT_SQL),
    (fu.funnel_feature_adoption, fu.FUNNEL_FEATURE_ADOPTION_SQL),
    (fu.funnel_cohort_comparison, fu.FUNNEL_COHORT_COMPARISON_SQL),
    (fu.funnel_retention_by_first_outcome, fu.FUNNEL_RETENTION_BY_FIRST_OUTCOME_SQL),
    (fu.funnel_cohort_retention, fu.FUNNEL_COHORT_RETENTION_SQL),
    (fu.funnel_nudge_job, fu.FUNNEL_NUDGE_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, where):
    d = os.path.join(os.environ["TEST_DATA_DIR"], where)
    assert_same(query(spark, d), d, sql)


def test_active_window_edges(spark):
    # made-up users: u1 has three rows spanning exactly 30 days (active),
    # u2 spans 31 days (not active), u3 has three rows on one day (active)
    rows = [("u1", "2025-01-01"), ("u1", "2025-01-15"), ("u1", "2025-01-31"),
            ("u2", "2025-01-01"), ("u2", "2025-01-15"), ("u2", "2025-02-01"),
            ("u3", "2025-03-01"), ("u3", "2025-03-01"), ("u3", "2025-03-01")]
    df = spark.createDataFrame(rows, "user_id string, d string").selectExpr(
        "user_id", "to_date(d) AS transaction_date")
    got = {r.user_id: r.is_active for r in fu.active_users(df).collect()}
    assert got == {"u1": True, "u2": False, "u3": True}


def test_nudges_depend_on_when_users_return(spark):
    # made-up users whose first transaction failed; they return on the given day of January, u5 on the same day
    rows = [("u1", 1, "Failed "), ("u2", 1, "failed"), ("u2", 4, "success"), ("u3", 1, "failed"), ("u3", 5, "failed"),
            ("u4", 1, " Success"), ("u5", 1, "failed"), ("u5", 1, "success"), ("u6", 30, "failed"), ("u7", 31, "success")]
    df = spark.createDataFrame([(u, f"2025-01-{d:02}", "UPI", 5.0, s) for u, d, s in rows + rows[:1]],
                               "user_id string, d string, transaction_type string, amount_inr double, status string")
    got = {(r.user_id, r.message): (r.send_date.day, r.returned)
           for r in fu.nudges(df.selectExpr("user_id", "to_date(d) AS transaction_date", "transaction_type", "amount_inr", "status")).collect()}
    assert got == {("u1", "reminder"): (2, False), ("u1", "cashback"): (4, False), ("u2", "reminder"): (2, True),
                   ("u3", "reminder"): (2, True), ("u3", "cashback"): (4, True), ("u5", "reminder"): (2, True),
                   ("u6", "reminder"): (31, False)}
