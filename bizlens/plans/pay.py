"""Pay analysis over an employee salary table.

Input columns: employee_id, gender ('Male'/'Female'), city, company_type,
industry, job_role, experience_years int, education, base_salary_lpa,
bonus_lpa, total_ctc_lpa (doubles, lakh per annum), remote_work.

Group statistics are single grouped aggregates; exact medians and
percentiles are selected by counting (``exact_quantiles``), so no group's
values are buffered whole.
Ranks and shares run over the aggregated rows, never over employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, rnd
from bizlens.operators.basics import distinct_by
from bizlens.operators.quantiles import exact_quantiles, null_safe_join
from bizlens.session import run_folder
from bizlens.sources import read_table, write_table

EXPERIENCE_BANDS = [(0, 0, "0"), (1, 2, "1-2"), (3, 5, "3-5"), (6, 10, "6-10"), (11, 15, "11-15")]


def experience_band(years: F.Column) -> F.Column:
    """Bands 0, 1-2, 3-5, 6-10, 11-15 and 15+ with their sort order."""
    expr = F.lit("15+")
    for lo, hi, label in reversed(EXPERIENCE_BANDS):
        expr = F.when(years.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def _gap(a: F.Column, b: F.Column) -> F.Column:
    return rnd(F.try_divide((a - b) * 100.0, a), 2)


def pay_gap(salaries: DataFrame, by: str = "job_role", a: str = "Male", b: str = "Female",
            top: int = 5) -> DataFrame:
    """Gender pay gap ``100 x (mean a - mean b) / mean a`` of total pay per
    role and overall, with head counts and the widest gaps flagged."""
    meas = lambda g: [F.avg(F.when(F.col("gender") == g, F.col("total_ctc_lpa"))).alias(f"mean_{g.lower()}"),
                      F.count(F.when(F.col("gender") == g, 1)).alias(f"n_{g.lower()}")]
    per = salaries.groupBy(F.col(by).alias("group")).agg(*meas(a), *meas(b))
    overall = salaries.agg(*meas(a), *meas(b)).select(F.lit("ALL").alias("group"), "*")
    ma, mb = F.col(f"mean_{a.lower()}"), F.col(f"mean_{b.lower()}")
    rows = per.unionByName(overall).withColumn("gap_pct", _gap(ma, mb))
    w = Window.orderBy(F.col("gap_pct").desc_nulls_last())
    ranked = rows.filter(F.col("group") != "ALL").withColumn("gap_rank", F.rank().over(w))
    return (rows.join(ranked.select("group", "gap_rank"), "group", "left")
            .withColumn("is_top", F.coalesce(F.col("gap_rank") <= top, F.lit(False)))
            .select("group", *[rnd(c, 2).alias(c) if c.startswith("mean") else c
                               for c in [f"mean_{a.lower()}", f"n_{a.lower()}",
                                         f"mean_{b.lower()}", f"n_{b.lower()}"]],
                    "gap_pct", "gap_rank", "is_top"))


def pay_distribution(salaries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count, mean, median, sample standard deviation, quartiles and 90th
    percentile of total pay per group, ranked by mean, with the highest and
    lowest city flagged."""
    by = by or ["city", "job_role"]
    g = salaries.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("total_ctc_lpa").alias("mean"),
        F.stddev_samp("total_ctc_lpa").alias("std"))
    q = exact_quantiles(salaries, "total_ctc_lpa", [0.25, 0.5, 0.75, 0.9], by=by)
    w = Window.orderBy(F.col("mean").desc())
    out = null_safe_join(g, q, by, "left").select(
        *by, "n", rnd("mean", 2).alias("mean"), rnd("q1", 2).alias("median"), rnd("std", 2).alias("std"),
        rnd("q0", 2).alias("p25"), rnd("q2", 2).alias("p75"), rnd("q3", 2).alias("p90"),
        F.rank().over(w).alias("mean_rank"))
    city = salaries.groupBy("city").agg(F.avg("total_ctc_lpa").alias("cm"))
    ext = city.agg(F.max("cm").alias("hi"), F.min("cm").alias("lo"))
    flags = city.crossJoin(ext).select("city", (F.col("cm") == F.col("hi")).alias("highest_city"),
                                       (F.col("cm") == F.col("lo")).alias("lowest_city"))
    return out.join(flags, "city", "left") if "city" in by else out


def experience_curve(salaries: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean base, bonus and total pay per role and experience band (or per
    year of experience)."""
    key = F.col("experience_years") if by_year else experience_band(F.col("experience_years"))
    return (salaries.groupBy("job_role", key.alias("experience"))
            .agg(F.count(F.lit(1)).alias("n"), rnd(F.avg("base_salary_lpa"), 2).alias("avg_base"),
                 rnd(F.avg("bonus_lpa"), 2).alias("avg_bonus"), rnd(F.avg("total_ctc_lpa"), 2).alias("avg_total")))


def rank_within(salaries: DataFrame, dim: str = "company_type", within: str = "job_role") -> DataFrame:
    """Rank of each ``dim`` value within ``within`` by mean pay and its share
    of the summed group means (a long-form matrix of ``within`` x ``dim``)."""
    g = salaries.groupBy(within, dim).agg(F.avg("total_ctc_lpa").alias("m"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(within)
    return g.select(within, dim, "n", rnd("m", 2).alias("mean_pay"),
                    F.rank().over(w.orderBy(F.col("m").desc())).alias("rank_in_group"),
                    rnd(F.col("m") * 100 / F.sum("m").over(w), 2).alias("share_of_means_pct"))


def premium(salaries: DataFrame, dim: str, baseline: str = "mean_of_means") -> DataFrame:
    """Pay premium of each ``dim`` value over a baseline: the unweighted mean
    of group means, the lowest group ('min'), or a named group."""
    g = salaries.groupBy(dim).agg(F.avg("total_ctc_lpa").alias("m"), F.count(F.lit(1)).alias("n"))
    if baseline == "mean_of_means":
        base = g.agg(F.avg("m").alias("base"))
    elif baseline == "min":
        base = g.agg(F.min("m").alias("base"))
    else:
        base = g.filter(F.col(dim) == baseline).select(F.col("m").alias("base"))
    return g.crossJoin(base).select(
        dim, "n", rnd("m", 2).alias("mean_pay"), rnd("base", 2).alias("baseline"),
        rnd(F.col("m") - F.col("base"), 2).alias("premium"),
        rnd(F.try_divide((F.col("m") - F.col("base")) * 100.0, F.col("base")), 2).alias("premium_pct"))


def top_entry_roles(salaries: DataFrame, max_years: int = 2, min_n: int = 10, k: int = 20) -> DataFrame:
    """Best-paid (role, industry, company type) groups for staff with at
    most ``max_years`` of experience, over groups of at least ``min_n``
    (a top-k report)."""
    g = (salaries.filter(F.col("experience_years") <= max_years)
         .groupBy("job_role", "industry", "company_type")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("total_ctc_lpa").alias("m"))
         .filter(F.col("n") >= min_n))
    w = Window.orderBy(F.col("m").desc())
    return (g.withColumn("pay_rank", F.dense_rank().over(w)).filter(F.col("pay_rank") <= k)
            .select("job_role", "industry", "company_type", "n", rnd("m", 2).alias("mean_pay"), "pay_rank"))


def gap_over_career(salaries: DataFrame, a: str = "Male", b: str = "Female") -> DataFrame:
    """Gender gap per role and year of experience, and the pay difference
    accumulated over a career (running sum of yearly mean differences)."""
    g = salaries.groupBy("job_role", "experience_years").agg(
        F.avg(F.when(F.col("gender") == a, F.col("total_ctc_lpa"))).alias("ma"),
        F.avg(F.when(F.col("gender") == b, F.col("total_ctc_lpa"))).alias("mb"))
    w = (Window.partitionBy("job_role").orderBy("experience_years")
         .rowsBetween(Window.unboundedPreceding, 0))
    diff = F.coalesce(F.col("ma") - F.col("mb"), F.lit(0.0))
    return g.select("job_role", "experience_years", rnd("ma", 2).alias(f"mean_{a.lower()}"),
                    rnd("mb", 2).alias(f"mean_{b.lower()}"), _gap(F.col("ma"), F.col("mb")).alias("gap_pct"),
                    rnd(F.sum(diff).over(w), 2).alias("cumulative_gap_lpa"))


# --------------------------------------------------------------------------
def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary survey, each employee once, with the columns above."""
    return (distinct_by(read_table(spark, data_dir, "salary_survey"), "employee_id")
            .withColumnsRenamed({"base_salary": "base_salary_lpa", "bonus": "bonus_lpa", "total_pay": "total_ctc_lpa"}))


def pay_matrix(salaries: DataFrame, row: str = "job_role", column: str = "industry") -> DataFrame:
    """Employees and mean total pay for every pair of a ``row`` and a
    ``column`` value, also for pairs that nobody holds."""
    held = salaries.groupBy(row, column).agg(F.count(F.lit(1)).alias("employees"), F.avg("total_ctc_lpa").alias("avg_pay"))
    every = held.select(row).distinct().crossJoin(F.broadcast(held.select(column).distinct()))  # a few names each
    return null_safe_join(every, held, [row, column], "left").select(
        row, column, F.coalesce("employees", F.lit(0)).alias("employees"), "avg_pay")


def pay_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the gender gap per role and pay by city and role, by experience
    and by education under ``out_dir``; returns the role by industry matrix."""
    out = out_dir or run_folder(spark, "pay")
    write_table(employees(spark, data_dir), f"{out}/employees")
    staff = spark.read.parquet(f"{out}/employees")
    for name, table in {"gender_gap": pay_gap(staff), "city_and_role": pay_distribution(staff),
                        "experience": experience_curve(staff), "education": premium(staff, "education")}.items():
        write_table(table, f"{out}/{name}")
    return pay_matrix(staff)


PAY_REPORT_JOB_SQL = """
WITH s AS (SELECT DISTINCT ON (employee_id) * FROM salary_survey),
g AS (SELECT * FROM (SELECT DISTINCT job_role FROM s), (SELECT DISTINCT industry FROM s))
SELECT job_role, industry, count(employee_id) AS employees, avg(total_pay) AS avg_pay
FROM g LEFT JOIN s USING (job_role, industry) GROUP BY ALL
"""


# --------------------------------------------------------------------------
def box_plot(salaries: DataFrame, by: str = "city") -> DataFrame:
    """Quartiles, whiskers and outliers of total pay per group.  Whiskers end
    at the last values within one and a half times the quartiles' distance."""
    pay = F.col("total_ctc_lpa")
    quartiles = exact_quantiles(salaries, "total_ctc_lpa", [0.25, 0.5, 0.75], by=[by]).toDF(by, "p25", "median", "p75")
    reach = 1.5 * (F.col("p75") - F.col("p25"))
    inside = (pay >= F.col("p25") - reach) & (pay <= F.col("p75") + reach)
    return null_safe_join(salaries.select(by, pay), quartiles, [by], "left").groupBy(by, "p25", "median", "p75").agg(
        F.count(F.lit(1)).alias("employees"), F.min(F.when(inside, pay)).alias("whisker_low"),
        F.max(F.when(inside, pay)).alias("whisker_high"), count_when(~inside).alias("outliers"),
    ).select(by, "employees", "p25", "median", "p75", "whisker_low", "whisker_high", "outliers")


def pay_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box plot of pay by city as a table."""
    return box_plot(employees(spark, data_dir))


PAY_BOX_PLOT_SQL = """
WITH s AS (SELECT DISTINCT ON (employee_id) * FROM salary_survey),
q AS (SELECT city, quantile_cont(total_pay, 0.25) AS p25, median(total_pay) AS median, quantile_cont(total_pay, 0.75) AS p75
      FROM s GROUP BY city),
i AS (SELECT *, total_pay BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside FROM s JOIN q USING (city))
SELECT city, count(*) AS employees, p25, median, p75, min(total_pay) FILTER (WHERE inside) AS whisker_low,
       max(total_pay) FILTER (WHERE inside) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS outliers
FROM i GROUP BY city, p25, median, p75
"""
