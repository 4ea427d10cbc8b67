"""Data-quality validation of a raw transaction extract.

The validation runs its rules in a fixed order: drop repeated rows,
standardise dates, canonicalise channel labels, then flag (never drop)
missing and negative amounts, missing customers and customers absent from
the master.  A profile of seven issue counts is taken before and after, and
an audit line records every rule's effect.

All rules are Column expressions over the extract; the master lookup is a
semi-join against the distinct customer ids, so nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import count_when, half_up_div
from bizlens.functions import sqltext as sq
from bizlens.session import run_folder
from bizlens.sources import SCHEMAS, read_table, table_path, write_table

DEDUPE_KEY = ["Transaction_ID", "Customer_ID", "Date", "Amount", "Channel"]
# canonical channel labels
CHANNELS = ["UPI", "NEFT", "IMPS", "Card", "Cash", "Net Banking"]
# accepted date formats, tried in this order (Spark pattern, SQL pattern, shape)
DATE_FORMATS = [
    ("yyyy-MM-dd", "%Y-%m-%d", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("dd/MM/yyyy", "%d/%m/%Y", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("MM-dd-yyyy", "%m-%d-%Y", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
    ("dd-MMM-yyyy", "%d-%b-%Y", r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"),
    ("MMMM dd, yyyy", "%B %d, %Y", r"^[A-Za-z]+ [0-9]{2}, [0-9]{4}$"),
    ("dd-MMMM-yyyy", "%d-%B-%Y", r"^[0-9]{2}-[A-Za-z]+-[0-9]{4}$"),
]
ISSUES = ["duplicate_records", "missing_amount", "missing_customer_id", "negative_amount",
          "channel_label_variants", "orphaned_fk", "non_standard_dates"]
FLAG_COLUMNS = ["missing_amount_flag", "missing_customer_flag", "negative_amount_flag",
                "orphaned_fk_flag"]


def parse_date(c: Column) -> Column:
    """The first accepted format that parses the trimmed text as a real
    calendar date, else NULL."""
    t = F.trim(c)
    return F.coalesce(*[F.when(t.rlike(shape), F.try_to_date(t, fmt))
                        for fmt, _, shape in DATE_FORMATS])


def standard_date(c: Column) -> Column:
    """ISO text of the parsed date; unparseable text is kept trimmed and
    NULL stays NULL."""
    return F.coalesce(F.date_format(parse_date(c), "yyyy-MM-dd"), F.trim(c))


def is_standard_date(c: Column) -> Column:
    """True when the text is a valid calendar date written exactly
    yyyy-MM-dd."""
    fmt, _, shape = DATE_FORMATS[0]
    return F.coalesce(c.rlike(shape) & F.try_to_date(c, fmt).isNotNull(), F.lit(False))


def channel_key(c: Column) -> Column:
    return F.translate(F.upper(c), ". ", "")


def canonical_channel(c: Column) -> Column:
    """Exact labels stay; otherwise a label matching after upper-casing and
    dropping dots and spaces is replaced by its canonical form; anything
    else is left unchanged."""
    mapping = F.create_map(*[x for lab in CHANNELS
                             for x in (F.lit(lab.upper().replace(" ", "")), F.lit(lab))])
    return F.when(c.isin(*CHANNELS), c).otherwise(F.coalesce(mapping[channel_key(c)], c))


def profile(df: DataFrame, master_ids: DataFrame, stage: str) -> DataFrame:
    """Seven issue counts and the quality score of one stage (one row)."""
    marked = df.join(master_ids.withColumn("_known", F.lit(True)), "Customer_ID", "left")
    agg = marked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct(*DEDUPE_KEY)).alias("_distinct"),
        count_when(F.col("Amount").isNull()).alias("missing_amount"),
        count_when(F.col("Customer_ID").isNull()).alias("missing_customer_id"),
        count_when(F.col("Amount") < 0).alias("negative_amount"),
        count_when(F.col("Channel").isNull() | ~F.col("Channel").isin(*CHANNELS))
        .alias("channel_label_variants"),
        count_when(F.col("Customer_ID").isNotNull() & F.col("_known").isNull()).alias("orphaned_fk"),
        count_when(~is_standard_date(F.col("Date"))).alias("non_standard_dates"))
    out = agg.withColumn("duplicate_records", F.col("total_rows") - F.col("_distinct"))
    issues = reduce(lambda a, b: a + b, [F.col(c) for c in ISSUES])
    out = out.withColumn("total_issues", issues)
    score = half_up_div((F.col("total_rows") - F.col("total_issues")) * 1000,
                        F.greatest(F.col("total_rows"), F.lit(1))) / 10.0
    return out.select(F.lit(stage).alias("stage"), "total_rows", *ISSUES, "total_issues",
                      F.greatest(score, F.lit(0.0)).alias("dq_score_pct"))


def master_ids(profiles: DataFrame) -> DataFrame:
    return profiles.select("Customer_ID").distinct()


def clean(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Apply the rules in order: deduplicate, dates, channels, flags."""
    d = raw.dropDuplicates(DEDUPE_KEY)
    d = (d.withColumn("Date", standard_date(F.col("Date")))
          .withColumn("Channel", canonical_channel(F.col("Channel"))))
    d = d.join(master.withColumn("_known", F.lit(True)), "Customer_ID", "left")
    cols = [f.name for f in SCHEMAS["dq_transactions"].fields]
    return d.select(
        *cols,
        F.col("Amount").isNull().cast("int").alias("missing_amount_flag"),
        F.col("Customer_ID").isNull().cast("int").alias("missing_customer_flag"),
        F.coalesce(F.col("Amount") < 0, F.lit(False)).cast("int").alias("negative_amount_flag"),
        (F.col("Customer_ID").isNotNull() & F.col("_known").isNull()).cast("int")
        .alias("orphaned_fk_flag"))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "dq_transactions"),
            master_ids(read_table(spark, data_dir, "risk_profiles")))


def dq_validation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table computed directly from the extract."""
    raw, master = _inputs(spark, data_dir)
    return clean(raw, master)


def profiles_before_after(raw: DataFrame, cleaned: DataFrame, master: DataFrame) -> DataFrame:
    return profile(raw, master, "before").unionByName(profile(cleaned, master, "after"))


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts and score before and after validation."""
    raw, master = _inputs(spark, data_dir)
    return profiles_before_after(raw, clean(raw, master), master)


def audit_log(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One line per rule with counts before and after and rows affected."""
    d = raw.dropDuplicates(DEDUPE_KEY)
    bad_date = lambda c: ~is_standard_date(c)
    bad_chan = lambda c: c.isNull() | ~c.isin(*CHANNELS)
    before = d.agg(F.count(F.lit(1)).alias("kept"),
                   count_when(bad_date(F.col("Date"))).alias("d0"),
                   count_when(bad_chan(F.col("Channel"))).alias("c0"))
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw_n"))
    after = cleaned.agg(count_when(bad_date(F.col("Date"))).alias("d1"),
                        count_when(bad_chan(F.col("Channel"))).alias("c1"),
                        *[F.sum(c).cast("long").alias(c) for c in FLAG_COLUMNS])
    one = raw_n.crossJoin(before).crossJoin(after)
    rows = [(1, "raw_n", "kept"), (2, "d0", "d1"), (3, "c0", "c1")] + \
           [(i + 4, c, c) for i, c in enumerate(FLAG_COLUMNS)]
    arr = F.array(*[F.struct(F.lit(n).alias("rule_no"), F.col(b).cast("long").alias("before_count"),
                             F.col(a).cast("long").alias("after_count")) for n, b, a in rows])
    return (one.select(F.inline(arr))
            .withColumn("records_affected", F.col("before_count") - F.col("after_count")))


def dq_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines of the validation rules."""
    raw, master = _inputs(spark, data_dir)
    return audit_log(raw, clean(raw, master))


def scorecard(profiles: DataFrame) -> DataFrame:
    """Per issue: counts and shares before and after, the change, and the
    score change."""
    names = ISSUES + ["total_issues"]
    b = profiles.filter(F.col("stage") == "before").select(
        *[F.col(c).alias("b_" + c) for c in names + ["total_rows", "dq_score_pct"]])
    a = profiles.filter(F.col("stage") == "after").select(
        *[F.col(c).alias("a_" + c) for c in names + ["total_rows", "dq_score_pct"]])
    one = b.crossJoin(a)
    arr = F.array(*[F.struct(F.lit(n).alias("issue"), F.col("b_" + n).alias("before_count"),
                             F.col("a_" + n).alias("after_count")) for n in names])
    share = lambda c, t: F.coalesce(F.round(F.try_divide(F.col(c) * 100.0, F.col(t)), 2), F.lit(0.0))
    return (one.select(F.inline(arr), "b_total_rows", "a_total_rows", "b_dq_score_pct", "a_dq_score_pct")
            .select("issue", "before_count", "after_count",
                    (F.col("after_count") - F.col("before_count")).alias("change"),
                    share("before_count", "b_total_rows").alias("before_pct"),
                    share("after_count", "a_total_rows").alias("after_pct"),
                    F.round(F.col("a_dq_score_pct") - F.col("b_dq_score_pct"), 1).alias("score_change")))


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after scorecard of the validation."""
    return scorecard(dq_profile(spark, data_dir))


def dq_validation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw extract end to end: profile before, publish the clean
    table (flagged rows included), the audit log, both profiles and the
    scorecard.  Outputs are overwritten, so a rerun replaces them.  Returns
    the clean table as published."""
    out = out_dir or run_folder(spark, "dq-validation")
    raw = spark.read.schema(SCHEMAS["dq_transactions"]).parquet(table_path(data_dir, "dq_transactions"))
    master = master_ids(read_table(spark, data_dir, "risk_profiles"))
    write_table(profile(raw, master, "before"), f"{out}/profile_before")
    write_table(clean(raw, master), f"{out}/clean")
    published = spark.read.parquet(f"{out}/clean")
    write_table(audit_log(raw, published), f"{out}/audit_log")
    write_table(profile(published, master, "after"), f"{out}/profile_after")
    profiles = spark.read.parquet(f"{out}/profile_before").unionByName(
        spark.read.parquet(f"{out}/profile_after"))
    write_table(scorecard(profiles), f"{out}/scorecard")
    return published


# --------------------------------------------------------------------------
def near_duplicates(raw: DataFrame) -> DataFrame:
    """Transactions keyed in again under a new id: same customer, date and
    amount.  The smallest id is kept and every other id is listed."""
    d = (raw.distinct().withColumn("txn_date", parse_date(F.col("Date")))
         .filter(F.col("Customer_ID").isNotNull() & F.col("Amount").isNotNull()
                 & F.col("txn_date").isNotNull())
         .select("Transaction_ID", "Customer_ID", "txn_date", "Amount"))
    keys = ["Customer_ID", "txn_date", "Amount"]
    groups = (d.groupBy(*keys).agg(F.min("Transaction_ID").alias("kept_transaction_id"),
                                   F.count_distinct("Transaction_ID").alias("_ids"))
              .filter(F.col("_ids") > 1))
    return (d.join(groups, keys).filter(F.col("Transaction_ID") != F.col("kept_transaction_id"))
            .select("Transaction_ID", "kept_transaction_id", *keys).distinct())


def dq_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus ids of transactions keyed in twice."""
    return near_duplicates(read_table(spark, data_dir, "dq_transactions"))


# ---- SQL statements of the same results -------------------------------------
def _sql_parse(c: str) -> str:
    t = f"trim({c})"
    parts = [f"CASE WHEN regexp_full_match({t}, '{shape}') THEN CAST(try_strptime({t}, '{pat}') AS DATE) END"
             for _, pat, shape in DATE_FORMATS]
    return "coalesce(" + ", ".join(parts) + ")"


def _sql_standard(c: str) -> str:
    return f"coalesce(strftime({_sql_parse(c)}, '%Y-%m-%d'), trim({c}))"


def _sql_is_standard(c: str) -> str:
    return (f"coalesce(regexp_full_match({c}, '{DATE_FORMATS[0][2]}') "
            f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)")


_LABELS = ", ".join(f"'{c}'" for c in CHANNELS)
_CANON = ("CASE WHEN Channel IN ({labels}) THEN Channel "
          + " ".join(f"WHEN replace(replace(upper(Channel), '.', ''), ' ', '') = '{c.upper().replace(' ', '')}' THEN '{c}'"
                     for c in CHANNELS) + " ELSE Channel END").format(labels=_LABELS)

_SQL_CLEAN = f"""
m AS (SELECT DISTINCT Customer_ID FROM risk_profiles),
d AS (SELECT DISTINCT ON (Transaction_ID, Customer_ID, Date, Amount, Channel) * FROM dq_transactions),
c AS (SELECT Transaction_ID, Customer_ID, {_sql_standard("Date")} AS Date, Amount, {_CANON} AS Channel,
             Category, Region, Transaction_Status, Reference_ID FROM d),
clean AS (SELECT c.*, CAST(Amount IS NULL AS INTEGER) AS missing_amount_flag,
                 CAST(c.Customer_ID IS NULL AS INTEGER) AS missing_customer_flag,
                 CAST(coalesce(Amount < 0, false) AS INTEGER) AS negative_amount_flag,
                 CAST(c.Customer_ID IS NOT NULL AND m.Customer_ID IS NULL AS INTEGER) AS orphaned_fk_flag
          FROM c LEFT JOIN m ON c.Customer_ID = m.Customer_ID)"""


def _sql_profile(src: str, stage: str) -> str:
    return f"""SELECT '{stage}' AS stage, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Transaction_ID, Customer_ID, Date, Amount, Channel FROM {src})) AS duplicate_records,
       count(*) FILTER (WHERE Amount IS NULL) AS missing_amount,
       count(*) FILTER (WHERE s.Customer_ID IS NULL) AS missing_customer_id,
       count(*) FILTER (WHERE Amount < 0) AS negative_amount,
       count(*) FILTER (WHERE Channel IS NULL OR Channel NOT IN ({_LABELS})) AS channel_label_variants,
       count(*) FILTER (WHERE s.Customer_ID IS NOT NULL AND m.Customer_ID IS NULL) AS orphaned_fk,
       count(*) FILTER (WHERE NOT {_sql_is_standard("Date")}) AS non_standard_dates
FROM {src} s LEFT JOIN m ON s.Customer_ID = m.Customer_ID"""


_SQL_PROFILES = f"""{_SQL_CLEAN},
p0 AS ({_sql_profile("dq_transactions", "before")} UNION ALL {_sql_profile("clean", "after")}),
prof AS (SELECT *, duplicate_records + missing_amount + missing_customer_id + negative_amount
                   + channel_label_variants + orphaned_fk + non_standard_dates AS total_issues FROM p0),
profiles AS (SELECT stage, total_rows, duplicate_records, missing_amount, missing_customer_id, negative_amount,
                    channel_label_variants, orphaned_fk, non_standard_dates, total_issues,
                    greatest({sq.half_up_div("(total_rows - total_issues) * 1000", "greatest(total_rows, 1)")} / 10.0, 0.0) AS dq_score_pct
             FROM prof)"""

DQ_VALIDATION_JOB_SQL = f"""WITH {_SQL_CLEAN}
SELECT * FROM clean
"""

DQ_PROFILE_SQL = f"""WITH {_SQL_PROFILES}
SELECT * FROM profiles
"""

DQ_SCORECARD_SQL = f"""WITH {_SQL_PROFILES},
b AS (SELECT * FROM profiles WHERE stage = 'before'), a AS (SELECT * FROM profiles WHERE stage = 'after'),
u AS (SELECT issue, bc, ac, b.total_rows AS tb, a.total_rows AS ta, a.dq_score_pct - b.dq_score_pct AS sc
      FROM b, a, (VALUES {", ".join(f"('{n}')" for n in ISSUES + ["total_issues"])}) v(issue),
      LATERAL (SELECT CASE issue {" ".join(f"WHEN '{n}' THEN b.{n}" for n in ISSUES + ["total_issues"])} END AS bc,
                      CASE issue {" ".join(f"WHEN '{n}' THEN a.{n}" for n in ISSUES + ["total_issues"])} END AS ac))
SELECT issue, bc AS before_count, ac AS after_count, ac - bc AS change,
       coalesce({sq.pct("bc", "tb", 2)}, 0) AS before_pct, coalesce({sq.pct("ac", "ta", 2)}, 0) AS after_pct,
       round(sc, 1) AS score_change
FROM u
"""

DQ_AUDIT_LOG_SQL = f"""WITH {_SQL_CLEAN},
n AS (SELECT (SELECT count(*) FROM dq_transactions) AS raw_n, (SELECT count(*) FROM d) AS kept,
             (SELECT count(*) FROM d WHERE NOT {_sql_is_standard("Date")}) AS d0,
             (SELECT count(*) FROM clean WHERE NOT {_sql_is_standard("Date")}) AS d1,
             (SELECT count(*) FROM d WHERE Channel IS NULL OR Channel NOT IN ({_LABELS})) AS c0,
             (SELECT count(*) FROM clean WHERE Channel IS NULL OR Channel NOT IN ({_LABELS})) AS c1,
             (SELECT sum(missing_amount_flag) FROM clean) AS f4, (SELECT sum(missing_customer_flag) FROM clean) AS f5,
             (SELECT sum(negative_amount_flag) FROM clean) AS f6, (SELECT sum(orphaned_fk_flag) FROM clean) AS f7)
SELECT rule_no, CAST(before_count AS BIGINT) AS before_count, CAST(after_count AS BIGINT) AS after_count,
       CAST(before_count - after_count AS BIGINT) AS records_affected FROM (
  SELECT 1 AS rule_no, raw_n::BIGINT AS before_count, kept::BIGINT AS after_count FROM n
  UNION ALL SELECT 2, d0, d1 FROM n UNION ALL SELECT 3, c0, c1 FROM n
  UNION ALL SELECT 4, f4, f4 FROM n UNION ALL SELECT 5, f5, f5 FROM n
  UNION ALL SELECT 6, f6, f6 FROM n UNION ALL SELECT 7, f7, f7 FROM n)
"""

DQ_NEAR_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT Transaction_ID, Customer_ID, {_sql_parse("Date")} AS txn_date, Amount
           FROM (SELECT DISTINCT * FROM dq_transactions)),
f AS (SELECT * FROM d WHERE Customer_ID IS NOT NULL AND Amount IS NOT NULL AND txn_date IS NOT NULL),
g AS (SELECT Customer_ID, txn_date, Amount, min(Transaction_ID) AS kept_transaction_id FROM f
      GROUP BY ALL HAVING count(DISTINCT Transaction_ID) > 1)
SELECT DISTINCT f.Transaction_ID, g.kept_transaction_id, f.Customer_ID, f.txn_date, f.Amount
FROM f JOIN g USING (Customer_ID, txn_date, Amount) WHERE f.Transaction_ID <> g.kept_transaction_id
"""
