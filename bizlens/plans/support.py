"""Customer-support service levels.

A ticket meets its service level when its resolution hours are within the
target of its priority (P1 4, P2 8, P3 24, P4 48 hours).  Agent, category
and weekly reports are single grouped aggregates over the flagged tickets;
the category x priority grid is zero-filled from the categories present
and the four priorities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import count_when, mean_money, norm_lower, norm_upper, ratio_round
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import with_scalars
from bizlens.session import run_folder
from bizlens.sources import SCHEMAS, read_table, table_path, write_table

# resolution targets in hours by priority
SLA_TARGETS = {"P1": 4, "P2": 8, "P3": 24, "P4": 48}
PRIORITIES = list(SLA_TARGETS)


def flag_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with target hours, whether the target was met and whether the
    recorded Y/N flag agrees."""
    targets = F.create_map(*[x for k, v in SLA_TARGETS.items() for x in (F.lit(k), F.lit(v))])
    pr = norm_upper("Priority")
    met = F.col("Resolution_Time_Hrs") <= F.col("target_hrs")
    # the outcome is held as "met_ok": column names are case-insensitive,
    # so "sla_met" would replace the recorded SLA_Met flag
    return (tickets.withColumn("priority_n", pr)
            .withColumn("target_hrs", targets[pr].cast("int"))
            .withColumn("met_ok", met)
            .withColumn("recorded_agrees", (F.col("SLA_Met") == "Y") == F.col("met_ok")))


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_tickets(read_table(spark, data_dir, "tickets"))


def support_sla_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket SLA outcome."""
    return _tickets(spark, data_dir).select("Ticket_ID", "target_hrs", F.col("met_ok").alias("sla_met"),
                                            "recorded_agrees")


_SQL_FLAGS = """
f AS (SELECT *, CASE upper(trim(Priority)) WHEN 'P1' THEN 4 WHEN 'P2' THEN 8 WHEN 'P3' THEN 24 WHEN 'P4' THEN 48 END AS target_hrs,
             upper(trim(Priority)) AS pn FROM tickets),
t AS (SELECT *, Resolution_Time_Hrs <= target_hrs AS met_ok FROM f),
flags AS (SELECT *, (SLA_Met = 'Y') = met_ok AS recorded_agrees FROM t)"""

SUPPORT_SLA_FLAGS_SQL = f"WITH {_SQL_FLAGS}\nSELECT Ticket_ID, CAST(target_hrs AS INTEGER) AS target_hrs, met_ok AS sla_met, recorded_agrees FROM flags\n"


# --------------------------------------------------------------------------
def agent_summary(flags: DataFrame) -> DataFrame:
    """Per agent: volume, mean hours, met and breached, compliance,
    satisfaction and a Critical / Warning / OK status on rounded values."""
    g = flags.groupBy("Assigned_Agent").agg(
        F.count(F.lit(1)).alias("tickets"),
        mean_money("Resolution_Time_Hrs", 2).alias("avg_hours"),
        count_when(F.col("met_ok")).alias("met"),
        count_when(~F.col("met_ok")).alias("breached"),
        (F.sum("CSAT_Score") * 1).alias("_cs"), F.count("CSAT_Score").alias("_cn"))
    g = g.withColumn("compliance_pct", ratio_round("met", F.col("met") + F.col("breached"), 1, 100))
    c, h = F.col("compliance_pct"), F.col("avg_hours")
    status = (F.when(F.coalesce((c < 75) & (h > 20), F.lit(False)), "Critical")
              .when(F.coalesce(c < 85, F.lit(False)) | F.coalesce(h > 15, F.lit(False)), "Warning")
              .otherwise("OK"))
    return g.select("Assigned_Agent", "tickets", "avg_hours", "met", "breached", "compliance_pct",
                    ratio_round("_cs", "_cn", 2).alias("avg_csat"), status.alias("status"))


def support_agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent scorecard."""
    return agent_summary(_tickets(spark, data_dir))


SUPPORT_AGENT_SUMMARY_SQL = f"""WITH {_SQL_FLAGS},
g AS (SELECT Assigned_Agent, count(*) AS tickets, {sq.mean_money("Resolution_Time_Hrs", 2)} AS avg_hours,
             count(*) FILTER (WHERE met_ok) AS met, count(*) FILTER (WHERE NOT met_ok) AS breached,
             {sq.ratio_round("sum(CSAT_Score)", "count(CSAT_Score)", 2)} AS avg_csat
      FROM flags GROUP BY Assigned_Agent),
h AS (SELECT *, {sq.ratio_round("met", "met + breached", 1, 100)} AS compliance_pct FROM g)
SELECT Assigned_Agent, tickets, avg_hours, met, breached, compliance_pct, avg_csat,
       CASE WHEN coalesce(compliance_pct < 75 AND avg_hours > 20, false) THEN 'Critical'
            WHEN coalesce(compliance_pct < 85, false) OR coalesce(avg_hours > 15, false) THEN 'Warning'
            ELSE 'OK' END AS status
FROM h
"""


# --------------------------------------------------------------------------
def sla_breakdown(flags: DataFrame) -> DataFrame:
    """Compliance for every category x priority pair (zero-filled), per
    category and per priority, with a status band."""
    meas = [F.count(F.lit(1)).alias("tickets"), count_when(F.col("met_ok")).alias("met"),
            F.count("met_ok").alias("measured")]
    cells = (flags.select("Category", "priority_n", "met_ok")
             .select(F.inline(F.array(
                 F.struct(F.col("Category").alias("Category"), F.col("priority_n").alias("Priority")),
                 F.struct(F.col("Category").alias("Category"), F.lit("ALL").alias("Priority")),
                 F.struct(F.lit("ALL").alias("Category"), F.col("priority_n").alias("Priority")))), "met_ok")
             .groupBy("Category", "Priority").agg(*meas))
    pris = flags.sparkSession.createDataFrame([(p,) for p in PRIORITIES], "Priority string")
    cats = flags.select("Category").distinct()
    grid = (cats.join(F.broadcast(pris), how="cross")
            .unionByName(cats.withColumn("Priority", F.lit("ALL")))
            .unionByName(pris.withColumn("Category", F.lit("ALL")).select("Category", "Priority")))
    j = grid.join(cells, ["Category", "Priority"], "left").select(
        "Category", "Priority", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("tickets", "met", "measured")])
    comp = F.coalesce(ratio_round("met", "measured", 1, 100), F.lit(0.0))
    return j.withColumn("compliance_pct", comp).withColumn(
        "status", F.when(F.col("compliance_pct") < 70, "Critical")
        .when(F.col("compliance_pct") < 85, "Warning").otherwise("OK"))


def support_sla_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category x priority compliance grid."""
    return sla_breakdown(_tickets(spark, data_dir))


SUPPORT_SLA_BREAKDOWN_SQL = f"""WITH {_SQL_FLAGS},
c AS (SELECT Category, pn AS Priority, met_ok FROM flags
      UNION ALL SELECT Category, 'ALL', met_ok FROM flags
      UNION ALL SELECT 'ALL', pn, met_ok FROM flags),
a AS (SELECT Category, Priority, count(*) AS tickets, count(*) FILTER (WHERE met_ok) AS met,
             count(met_ok) AS measured FROM c GROUP BY ALL),
p AS (SELECT * FROM (VALUES ('P1'), ('P2'), ('P3'), ('P4')) v(Priority)),
cats AS (SELECT DISTINCT Category FROM tickets),
grid AS (SELECT Category, Priority FROM cats, p UNION ALL SELECT Category, 'ALL' FROM cats
         UNION ALL SELECT 'ALL', Priority FROM p),
j AS (SELECT g.Category, g.Priority, coalesce(tickets, 0) AS tickets, coalesce(met, 0) AS met,
             coalesce(measured, 0) AS measured FROM grid g LEFT JOIN a USING (Category, Priority)),
k AS (SELECT *, coalesce({sq.ratio_round("met", "measured", 1, 100)}, 0) AS compliance_pct FROM j)
SELECT *, CASE WHEN compliance_pct < 70 THEN 'Critical' WHEN compliance_pct < 85 THEN 'Warning' ELSE 'OK' END AS status
FROM k
"""


# --------------------------------------------------------------------------
def weekly_trend(flags: DataFrame, incident_start: dt.date, incident_end: dt.date) -> DataFrame:
    """Monday-start weeks: volume, compliance and mean hours, the worst
    weeks, and mean compliance over weeks untouched by the incident."""
    g = flags.groupBy(F.to_date(F.date_trunc("week", F.col("Date"))).alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets"), count_when(F.col("met_ok")).alias("met"),
        F.count("met_ok").alias("measured"), mean_money("Resolution_Time_Hrs", 2).alias("avg_hours"))
    g = g.withColumn("_raw", F.try_divide(F.col("met") * 100.0, F.col("measured"))) \
         .withColumn("compliance_pct", ratio_round("met", "measured", 1, 100))
    clear = ~((F.col("week_start") <= F.lit(incident_end))
              & (F.date_add("week_start", 6) >= F.lit(incident_start)))
    s = g.agg(F.min("compliance_pct").alias("_worst"),
              F.round(F.avg(F.when(clear, F.col("_raw"))), 1).alias("baseline_compliance_pct"))
    return with_scalars(g, s).select(
        "week_start", "tickets", "compliance_pct", "avg_hours",
        F.coalesce(F.col("compliance_pct") == F.col("_worst"), F.lit(False)).alias("is_worst"),
        "baseline_compliance_pct")


def support_weekly_trend(spark: SparkSession, data_dir: str,
                         incident_start: dt.date = dt.date(2025, 2, 15),
                         incident_end: dt.date = dt.date(2025, 2, 21)) -> DataFrame:
    """Weekly service-level trend around an incident window."""
    return weekly_trend(_tickets(spark, data_dir), incident_start, incident_end)


SUPPORT_WEEKLY_TREND_SQL = f"""WITH {_SQL_FLAGS},
g AS (SELECT CAST(date_trunc('week', Date) AS DATE) AS week_start, count(*) AS tickets,
             count(*) FILTER (WHERE met_ok) AS met, count(met_ok) AS measured,
             {sq.mean_money("Resolution_Time_Hrs", 2)} AS avg_hours FROM flags GROUP BY 1),
h AS (SELECT *, met * 100.0 / nullif(measured, 0) AS raw, {sq.ratio_round("met", "measured", 1, 100)} AS compliance_pct FROM g),
s AS (SELECT min(compliance_pct) AS worst,
             round(avg(raw) FILTER (WHERE NOT (week_start <= DATE '2025-02-21' AND week_start + 6 >= DATE '2025-02-15')), 1) AS base FROM h)
SELECT week_start, tickets, compliance_pct, avg_hours, coalesce(compliance_pct = worst, false) AS is_worst,
       base AS baseline_compliance_pct
FROM h, s
"""


# --------------------------------------------------------------------------
def kpis(flags: DataFrame) -> DataFrame:
    """Headline support figures in one row."""
    st = norm_lower("Status")
    a = flags.agg(F.count(F.lit(1)).alias("tickets"), count_when(F.col("met_ok")).alias("_m"),
                  F.count("met_ok").alias("_n"), mean_money("Resolution_Time_Hrs", 2).alias("avg_hours"),
                  F.sum("CSAT_Score").alias("_cs"), F.count("CSAT_Score").alias("_cn"),
                  count_when(st == "escalated").alias("escalations"),
                  count_when(st == "open").alias("open_tickets"),
                  F.count_distinct("Assigned_Agent").alias("agents"))
    return a.select("tickets", ratio_round("_m", "_n", 1, 100).alias("compliance_pct"), "avg_hours",
                    ratio_round("_cs", "_cn", 2).alias("avg_csat"), "escalations", "open_tickets", "agents")


def support_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline support KPIs."""
    return kpis(_tickets(spark, data_dir))


SUPPORT_KPIS_SQL = f"""WITH {_SQL_FLAGS}
SELECT count(*) AS tickets, {sq.ratio_round("count(*) FILTER (WHERE met_ok)", "count(met_ok)", 1, 100)} AS compliance_pct,
       {sq.mean_money("Resolution_Time_Hrs", 2)} AS avg_hours,
       {sq.ratio_round("sum(CSAT_Score)", "count(CSAT_Score)", 2)} AS avg_csat,
       count(*) FILTER (WHERE lower(trim(Status)) = 'escalated') AS escalations,
       count(*) FILTER (WHERE lower(trim(Status)) = 'open') AS open_tickets,
       count(DISTINCT Assigned_Agent) AS agents
FROM flags
"""


def support_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Periodic service-level run: read tickets with the declared schema,
    publish per-ticket flags, the breakdown, weekly trend and KPI tables,
    overwriting on rerun, and return the agent summary."""
    out = out_dir or run_folder(spark, "support-report")
    raw = spark.read.schema(SCHEMAS["tickets"]).parquet(table_path(data_dir, "tickets"))
    write_table(flag_tickets(raw), f"{out}/sla_flags")
    flags = spark.read.parquet(f"{out}/sla_flags")
    write_table(sla_breakdown(flags), f"{out}/sla_breakdown")
    write_table(weekly_trend(flags, dt.date(2025, 2, 15), dt.date(2025, 2, 21)), f"{out}/weekly_trend")
    write_table(kpis(flags), f"{out}/kpis")
    write_table(agent_summary(flags), f"{out}/agent_summary")
    return spark.read.parquet(f"{out}/agent_summary")


SUPPORT_REPORT_JOB_SQL = SUPPORT_AGENT_SUMMARY_SQL
