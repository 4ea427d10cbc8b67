"""URL filter by host reputation.

Pages with known outcomes say how often a host serves bad content.  A host
with few of them borrows from its registered domain, the domain from its
suffix and the suffix from all pages: at each level a beta-binomial prior is
fitted to the spread between groups, and the counts below are shrunk towards
it.  A host is blocked when even the lower bound of its posterior bad rate is
above the limit.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import lower_ascii, settle, whole
from bizlens.operators.basics import with_scalars
from bizlens.sources.tables import read_table

# (host, path prefix, verdict): a rule holds for its host and all subdomains
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# suffixes of several labels under which names are registered
SUFFIXES = ("co.uk", "com.au", "co.jp", "com.br", "github.io", "example.com", "example.net", "example.org")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL; empty when there is no ``://`` or no URL."""
    return lower_ascii(F.regexp_extract(whole(url), _URL, 1))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty like ``host_of``."""
    return F.regexp_extract(whole(url), _URL, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(
        *(F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                 F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest_first),
        F.lit(None).cast("struct<rule:string,verdict:string>"))


def suffix_of(host: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """The part of a host under which names are registered."""
    return F.coalesce(*(F.when((host == s) | F.endswith(host, F.lit("." + s)), F.lit(s)) for s in suffixes),
                      F.substring_index(host, ".", -1))


def _shrink(groups: DataFrame, prior_mean: str, mean: str, strength: str) -> DataFrame:
    """Add to each group (counts ``n``, ``bad``; column ``prior_mean``) its
    shrunk bad rate and the strength of the prior, in pages, that the spread
    between groups supports (method of moments, held within 2 to 1000)."""
    p = F.col(prior_mean)
    spread = groups.where("n > 0").agg(
        F.sum("n").alias("_n"), F.count("*").alias("_g"), F.sum(F.col("n") * F.col("n")).alias("_nn"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - p, 2)).alias("_s"),
        F.avg(p * (1 - p)).alias("_v"))
    within = F.col("_g") * F.col("_v")
    room = (F.col("_n") - F.col("_nn") / F.col("_n") - F.col("_g") + 1) * F.col("_v")
    rho = F.when(room > 0, (F.col("_s") - within) / room)
    spread = spread.select(F.when(rho > 0, F.greatest(F.lit(2.0), F.least(F.lit(1000.0), 1 / rho - 1)))
                           .otherwise(F.lit(1000.0)).alias(strength))
    return with_scalars(groups, spread).withColumn(
        mean, (F.col("bad") + F.col(strength) * p) / (F.col("n") + F.col(strength)))


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES, z: float = 1.645) -> DataFrame:
    """Posterior bad rate of every host.

    ``pages`` has ``host`` and ``bad`` (1, 0, or NULL when the outcome isn't
    known).  Returns host, n and bad (known outcomes), ``rate`` (posterior
    mean) and ``low`` (its one-sided lower bound, ``z`` standard deviations
    down).  Hosts without outcomes take their domain's rate; without any
    outcome at all, every rate is one half.  Pages are counted per host first,
    so a host with a third of all pages costs one row from there on.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    suffix = suffix_of(F.col("host"), suffixes)
    below = F.expr("left(host, greatest(length(host) - length(suffix) - 1, 0))")
    hosts = settle(hosts.withColumn("suffix", suffix).withColumn(
        "domain", F.concat_ws(".", F.nullif(F.substring_index(below, ".", -1), F.lit("")), "suffix")))
    counts = lambda by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(F.coalesce((F.sum("bad") + 1) / (F.sum("n") + 2), F.lit(0.5)).alias("overall"))
    suffix_rates = _shrink(with_scalars(counts(["suffix"]), overall), "overall", "suffix_rate", "k").select(
        "suffix", "suffix_rate")
    domain_rates = _shrink(counts(["suffix", "domain"]).join(suffix_rates, "suffix"),
                           "suffix_rate", "domain_rate", "k").select("domain", "domain_rate")
    a_plus_b = F.col("n") + F.col("k")
    return (_shrink(hosts.join(domain_rates, "domain"), "domain_rate", "rate", "k")
            .withColumn("low", F.greatest(F.lit(0.0), F.col("rate") - z * F.sqrt(
                F.col("rate") * (1 - F.col("rate")) / (a_plus_b + 1))))
            .select("host", "n", "bad", "rate", "low"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, max_bad_rate: float = 0.25,
                suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Judge pages (``page_id``, ``url``, ``bad``) by rule, else by reputation.

    Returns page_id, host, path, rule, verdict, rate and low, a row for every
    row of ``pages``, repeated ones too.  A NULL or malformed URL has an empty
    host and path; such pages share the reputation of the empty host.  Other
    columns aren't read.  An empty table gives an empty result.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    known = host_reputation(parts, suffixes).select("host", "rate", "low")
    return (parts.join(known, "host", "left")
            .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "fit.rule",
                    F.coalesce("fit.verdict", F.when(F.col("low") > max_bad_rate, "block").otherwise("allow"))
                    .alias("verdict"), "rate", "low"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page.  A page's outcome is the label of the document
    whose number its path carries: bad when of low quality or toxic."""
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:[/.]|$)", 1)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.when(number != "", number.cast("long")).alias("doc_id"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    return filter_urls(pages.join(labels, "doc_id", "left"))
