"""Which campaign brought a shop visit, and how do the campaigns compare?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import count_when, pct
from bizlens.operators.intervals import at_time, disjoint_pieces
from bizlens.plans.clickstream import AD_CLICK, IMPRESSION, PURCHASE
from bizlens.session import run_folder
from bizlens.sources import read_table, write_table

# name, first and last day of the shop's campaigns; each runs up to 00:00 of its last day
CAMPAIGNS = [
    ("Pantry Week", "2025-01-06", "2025-01-20"),
    ("Spring Fresh", "2025-02-01", "2025-03-16"),
    ("Dairy Days", "2025-03-10", "2025-03-31"),
    ("Summer Coolers", "2025-04-15", "2025-06-01"),
    ("Monsoon Preview", "2025-08-01", "2025-08-15"),
]


def campaign_table(spark: SparkSession, campaigns: list[tuple[str, str, str]] = CAMPAIGNS) -> DataFrame:
    """Campaigns as rows: campaign_name, starts and ends."""
    rows = spark.createDataFrame(campaigns, "campaign_name string, starts string, ends string")
    return rows.select("campaign_name", *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("starts", "ends")))


def attributed_visits(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit with its cookie, start and campaign, and whether it
    saw an ad, clicked one and purchased.  A visit belongs to the campaign
    that runs when it starts; of several, to the one that began last."""
    has = lambda kind, name: F.max(F.col("event_type") == kind).alias(name)
    visits = events.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"), F.min("event_time").alias("visit_start"),
        has(IMPRESSION, "saw_ad"), has(AD_CLICK, "clicked_ad"), has(PURCHASE, "purchased"))
    return at_time(visits, "visit_start", disjoint_pieces(campaigns, "starts", "ends", ["campaign_name"]))


def click_visit_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign of each visit, NULL where none was running."""
    return attributed_visits(read_table(spark, data_dir, "web_events"), campaign_table(spark)).select(
        "visit_id", "cookie_id", "visit_start", "campaign_name")


_CAMPAIGN_VALUES = ", ".join(f"('{name}', TIMESTAMP '{first}', TIMESTAMP '{last}')" for name, first, last in CAMPAIGNS)
_VISITS_SQL = f"""
c(campaign_name, starts, ends) AS (VALUES {_CAMPAIGN_VALUES}),
v AS (SELECT visit_id, min(cookie_id) AS cookie_id, min(event_time) AS visit_start, bool_or(event_type = 4) AS saw,
             bool_or(event_type = 5) AS clicked, bool_or(event_type = 3) AS bought FROM web_events GROUP BY visit_id),
a AS (SELECT v.*, (SELECT arg_max(campaign_name, starts) FROM c WHERE visit_start BETWEEN starts AND ends) AS campaign_name
      FROM v)"""

CLICK_VISIT_CAMPAIGNS_SQL = f"WITH {_VISITS_SQL} SELECT visit_id, cookie_id, visit_start, campaign_name FROM a"


# --------------------------------------------------------------------------
def compare_campaigns(visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visits, visitors and purchase rates of each campaign and of the time
    outside all campaigns, with the uplift among visits that saw an ad only
    and that also clicked one over those that saw none."""
    groups = {"clicked": F.col("saw_ad") & F.col("clicked_ad"), "seen": F.col("saw_ad") & ~F.col("clicked_ad"),
              "unseen": ~F.col("saw_ad")}
    counts = visits.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("cookie_id").alias("cookies"),
        count_when(F.col("purchased")).alias("purchases"),
        *(count_when(group).alias(f"{name}_visits") for name, group in groups.items()),
        *(count_when(group & F.col("purchased")).alias(f"{name}_purchases") for name, group in groups.items()))
    every = counts.unionByName(campaigns.select("campaign_name").join(counts, "campaign_name", "left_anti"),
                               allowMissingColumns=True).fillna(0)
    rates = every.select("campaign_name", "visits", "cookies", "purchases", pct("purchases", "visits").alias("purchase_pct"),
                         *(pct(f"{name}_purchases", f"{name}_visits").alias(f"{name}_pct") for name in groups))
    return rates.select("*", (F.col("clicked_pct") - F.col("unseen_pct")).alias("clicked_uplift"),
                        (F.col("seen_pct") - F.col("unseen_pct")).alias("seen_uplift"))


def click_campaign_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the visits with their cookie and campaign under ``out_dir``,
    and compare the campaigns."""
    visits = f"{out_dir or run_folder(spark, 'campaigns')}/visit_campaigns"
    write_table(attributed_visits(read_table(spark, data_dir, "web_events"), campaign_table(spark)), visits)
    return compare_campaigns(spark.read.parquet(visits), campaign_table(spark))


CLICK_CAMPAIGN_REPORT_JOB_SQL = f"""
WITH {_VISITS_SQL},
r AS (SELECT campaign_name, count(*) AS visits, count(DISTINCT cookie_id) AS cookies, count(*) FILTER (WHERE bought) AS purchases,
             100.0 * avg(bought::INT) AS purchase_pct, 100.0 * avg(bought::INT) FILTER (WHERE saw AND clicked) AS clicked_pct,
             100.0 * avg(bought::INT) FILTER (WHERE saw AND NOT clicked) AS seen_pct,
             100.0 * avg(bought::INT) FILTER (WHERE NOT saw) AS unseen_pct
      FROM a GROUP BY campaign_name),
e AS (SELECT * FROM r UNION ALL BY NAME
      SELECT campaign_name, 0 AS visits, 0 AS cookies, 0 AS purchases FROM c
      WHERE campaign_name NOT IN (SELECT campaign_name FROM r WHERE campaign_name IS NOT NULL))
SELECT *, clicked_pct - unseen_pct AS clicked_uplift, seen_pct - unseen_pct AS seen_uplift FROM e
"""
