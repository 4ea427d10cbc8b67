"""Subscription, ledger and support analyses against their DuckDB
statements, plus the published balance example."""

import datetime as dt
import os

import pytest

from bizlens.plans import ledger as lg
from bizlens.plans import subscriptions as sb
from bizlens.plans import support as sp
from tests.oracle import assert_same

CASES = [
    (sb.subs_plan_intervals, sb.SUBS_PLAN_INTERVALS_SQL),
    (sb.subs_churn, sb.SUBS_CHURN_SQL),
    (sb.subs_plan_snapshot, sb.SUBS_PLAN_SNAPSHOT_SQL),
    (sb.subs_plan_starts, sb.SUBS_PLAN_STARTS_SQL),
    (sb.subs_time_to_annual, sb.SUBS_TIME_TO_ANNUAL_SQL),
    (sb.subs_transitions, sb.SUBS_TRANSITIONS_SQL),
    (sb.subs_revenue_movement, sb.SUBS_REVENUE_MOVEMENT_SQL),
    (lg.ledger_txn_summary, lg.LEDGER_TXN_SUMMARY_SQL),
    (lg.ledger_monthly_active, lg.LEDGER_MONTHLY_ACTIVE_SQL),
    (lg.ledger_closing_balances, lg.LEDGER_CLOSING_BALANCES_SQL),
    (lg.ledger_balance_movement, lg.LEDGER_BALANCE_MOVEMENT_SQL),
    (sp.support_sla_flags, sp.SUPPORT_SLA_FLAGS_SQL),
    (sp.support_agent_summary, sp.SUPPORT_AGENT_SUMMARY_SQL),
    (sp.support_sla_breakdown, sp.SUPPORT_SLA_BREAKDOWN_SQL),
    (sp.support_weekly_trend, sp.SUPPORT_WEEKLY_TREND_SQL),
    (sp.support_kpis, sp.SUPPORT_KPIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, where):
    d = os.path.join(os.environ["TEST_DATA_DIR"], where)
    assert_same(query(spark, d), d, sql)


def test_closing_balance_example(spark):
    # made-up ledger: +312 in January, nothing in February, -952 in March,
    # nothing in April; another customer spans the range
    rows = [(1, "2024-01-05", "deposit", 312), (1, "2024-03-02", "purchase", 500),
            (1, "2024-03-09", "withdrawal", 452), (2, "2024-01-01", "deposit", 10),
            (2, "2024-04-30", "Deposit ", 5)]
    df = spark.createDataFrame(rows, "customer_id long, d string, txn_type string, txn_amount int") \
        .selectExpr("customer_id", "to_date(d) AS txn_date", "txn_type", "txn_amount",
                    "lower(trim(txn_type)) AS t")
    got = [(r.month_start.month, r.net_change, r.closing_balance)
           for r in lg.closing_balances(df).filter("customer_id = 1").orderBy("month_start").collect()]
    assert got == [(1, 312, 312), (2, 0, 312), (3, -952, -640), (4, 0, -640)]


def test_journey_positions_across_buckets(spark):
    # made-up journey spanning several months: positions and neighbours
    # must be continuous across month buckets
    rows = [(7, 0, "2020-01-01"), (7, 1, "2020-01-08"), (7, 2, "2020-03-08"),
            (7, 3, "2020-07-01"), (7, 4, "2021-02-01"), (8, 0, "2020-01-01")]
    df = spark.createDataFrame(rows, "customer_id long, plan_id int, d string") \
        .selectExpr("customer_id", "plan_id", "to_date(d) AS start_date")
    got = sb.journeys(df).filter("customer_id = 7").orderBy("step").collect()
    assert [r.step for r in got] == [1, 2, 3, 4, 5]
    assert [r.prev_plan_id for r in got] == [None, 0, 1, 2, 3]
    assert [r.next_plan_id for r in got] == [1, 2, 3, 4, None]
    assert got[1].days_held == 60 and got[4].end_date is None


def test_revenue_movement_adds_up(spark):
    rows = [(1, "2024-01-05", 0), (1, "2024-01-12", 1), (1, "2024-03-01", 2), (1, "2024-05-31", 3), (1, "2024-06-30", 4),
            (2, "2024-01-01", 1), (2, "2024-01-01", 2), (2, "2024-03-10", 4), (2, "2024-06-01", 1), (2, "2024-06-01", 1)]
    subs = spark.createDataFrame(rows, "customer_id long, d string, plan_id int").selectExpr("customer_id", "plan_id", "to_date(d) AS start_date")
    got = [tuple(r)[1:] for r in sb.revenue_movement(subs).orderBy("month_start").collect()]
    year = 199 / 12
    assert got == [pytest.approx(want) for want in [
        (0, 29.8, 0, 0, 0, 29.8), (29.8, 0, 0, 0, 0, 29.8), (29.8, 0, 10, 0, 19.9, 19.9), (19.9, 0, 0, 0, 0, 19.9),
        (19.9, 0, 0, 19.9 - year, 0, year), (year, 9.9, 0, 0, year, 9.9)]]
