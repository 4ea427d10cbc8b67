"""Customer review analysis: theme tagging, sentiment classification,
attaching labels returned by an external classifier, and the voice of the
customer summary.

Input ``reviews``: review_id, product, review_text, sentiment_label
(positive / negative / neutral, may be NULL).  Everything is Column
expressions except a caller-supplied classifier, which runs over Arrow
batches in ``mapInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, rnd

THEMES = ["product_quality", "delivery", "pricing", "customer_support", "packaging", "effectiveness", "other"]
SENTIMENTS = ["positive", "negative", "neutral"]


def theme_of(product: F.Column, keywords: list[tuple[str, str]]) -> F.Column:
    """Theme of the first (keyword, theme), in list order, whose keyword is in
    the product name, ignoring case; else other."""
    p = F.lower(product)
    expr = F.lit("other")
    for kw, theme in reversed(keywords):
        expr = F.when(p.contains(kw.lower()), F.lit(theme)).otherwise(expr)
    return expr


def tag_themes(reviews: DataFrame, keywords: list[tuple[str, str]]) -> DataFrame:
    """Each review with its theme."""
    return reviews.select("review_id", "product", theme_of(F.col("product"), keywords).alias("theme"))


def classify_reviews(reviews: DataFrame, keywords: list[tuple[str, str]], classifier=None,
                     schema: str = "review_id long, sentiment string, theme string") -> DataFrame:
    """Give each review a sentiment and one of seven themes.

    ``classifier`` is a function from an iterator of pandas frames (the
    review columns) to an iterator of frames with review_id, sentiment and
    theme; it runs batch by batch in ``mapInPandas``.  Without one, the
    stored label gives the sentiment (neutral when missing) and the product
    keyword gives the theme."""
    if classifier is not None:
        return reviews.mapInPandas(classifier, schema)
    label = F.lower(F.trim("sentiment_label"))
    return reviews.select("review_id", F.when(label.isin(*SENTIMENTS), label).otherwise("neutral").alias("sentiment"),
                          theme_of(F.col("product"), keywords).alias("theme"))


LINE = r"^\s*([0-9]+)\s*\|\s*([A-Za-z]+)\s*\|\s*([A-Za-z_]+)\s*$"


def attach_labels(reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """Parse classifier responses of ``id|sentiment|theme`` lines, skip lines
    that do not parse or name an unknown sentiment or theme, keep the last
    line for a repeated id (response order, then line order), and attach to
    every review; reviews without a line get neutral and other.

    ``responses`` has an ordering key ``response_no`` and the ``text``."""
    lines = responses.select("response_no", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    parsed = lines.select(
        "response_no", "line_no",
        F.regexp_extract("line", LINE, 1).alias("rid"),
        F.lower(F.regexp_extract("line", LINE, 2)).alias("sentiment"),
        F.lower(F.regexp_extract("line", LINE, 3)).alias("theme"))
    ok = parsed.filter((F.col("rid") != "") & F.col("sentiment").isin(*SENTIMENTS) & F.col("theme").isin(*THEMES))
    last = ok.groupBy(F.col("rid").cast("long").alias("review_id")).agg(
        F.max_by(F.struct("sentiment", "theme"), F.struct("response_no", "line_no")).alias("v"))
    return (reviews.join(last, "review_id", "left")
            .select("review_id", "product", F.coalesce(F.col("v.sentiment"), F.lit("neutral")).alias("sentiment"),
                    F.coalesce(F.col("v.theme"), F.lit("other")).alias("theme")))


def voice_of_customer(classified: DataFrame, reviews: DataFrame, themes: int = 4, products: int = 5,
                      samples: int = 4) -> DataFrame:
    """Sentiment counts and shares, the most frequent negative themes, the
    products with the highest negative rate and a few complaints (chosen by
    a hash of the review id, so repeatable), as (section, label, value,
    text) rows."""
    c = classified.join(reviews.select("review_id", "product", "review_text"), ["review_id"], "left") \
        if "product" not in classified.columns else \
        classified.join(reviews.select("review_id", "review_text"), "review_id", "left")
    sent = c.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    sent = sent.select(F.lit("sentiment").alias("section"), F.col("sentiment").alias("label"),
                       F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("text"),
                       rnd(F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy()), 2).alias("share_pct"))
    neg = c.filter(F.col("sentiment") == "negative")
    top_t = (neg.groupBy("theme").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "theme").limit(themes)
             .select(F.lit("negative_theme").alias("section"), F.col("theme").alias("label"),
                     F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("text"),
                     F.lit(None).cast("double").alias("share_pct")))
    rate = c.groupBy("product").agg(count_when(F.col("sentiment") == "negative").alias("neg"),
                                    F.count(F.lit(1)).alias("n"))
    top_p = (rate.withColumn("r", F.col("neg") * 100.0 / F.col("n")).orderBy(F.col("r").desc(), "product")
             .limit(products)
             .select(F.lit("negative_product").alias("section"), F.col("product").alias("label"),
                     rnd("r", 2).alias("value"), F.lit(None).cast("string").alias("text"),
                     F.lit(None).cast("double").alias("share_pct")))
    sample = (neg.orderBy(F.xxhash64("review_id"), "review_id").limit(samples)
              .select(F.lit("sample_complaint").alias("section"), F.col("review_id").cast("string").alias("label"),
                      F.lit(None).cast("double").alias("value"), F.col("review_text").alias("text"),
                      F.lit(None).cast("double").alias("share_pct")))
    return sent.unionByName(top_t).unionByName(top_p).unionByName(sample)
