"""Product-listing extraction from stored web pages.

Lists of simple items are found with a regular expression whose groups are
the fields (``extract_cards``), as a JVM string function over every page.
Product cards are nested elements, which a small HTML reader follows in Arrow
batches (``product_cards``).  An item missing any field is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.session import run_folder
from bizlens.sources import read_table, write_table

# elements that never have an end tag
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def extract_cards(pages: DataFrame, card_pattern: str, fields: list[str]) -> DataFrame:
    """One row per complete card: page_id, platform, position and the
    ``fields`` captured by the numbered groups of ``card_pattern``."""
    arrays = [F.regexp_extract_all("html", F.lit(card_pattern), i + 1).alias(f) for i, f in enumerate(fields)]
    host = F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1)
    cards = pages.select("page_id", host.alias("platform"),
                         F.posexplode(F.arrays_zip(*arrays)).alias("position", "card"))
    out = cards.select("page_id", "platform", "position",
                       *[F.trim(F.col("card")[f]).alias(f) for f in fields])
    complete = None
    for f in fields:
        c = F.col(f).isNotNull() & (F.col(f) != "")
        complete = c if complete is None else complete & c
    return out.filter(complete)


def parse_price(text: F.Column) -> F.Column:
    """The first number in a price text ('Rs 1,299', '₹45.50'), commas dropped."""
    return F.regexp_extract(F.regexp_replace(text, ",", ""), r"([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")


class CardReader(HTMLParser):
    """Texts of the first elements of given classes inside each element of
    class ``card``.  Cards that are never closed end with the page."""

    def __init__(self, card: str, fields: list[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.card, self.fields = card, fields
        self.cards: list[dict[str, list[str]]] = []
        self.open: list[tuple[str, dict | None, list[list[str]]]] = []  # tag, card that it is, texts that it fills

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = (dict(attrs).get("class") or "").split()
        texts = []
        for _, card, _ in self.open:
            for field in self.fields:
                if card is not None and field in classes and field not in card:
                    card[field] = []
                    texts.append(card[field])
        card = {} if self.card in classes else None
        if card is not None:
            self.cards.append(card)
        if tag not in VOID:
            self.open.append((tag, card, texts))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]  # elements left open inside end here too
                return

    def handle_data(self, data: str) -> None:
        for _, _, texts in self.open:
            for text in texts:
                text.append(data)


def read_cards(html: str, card: str, fields: list[str]) -> list[list[str]]:
    """Field texts of the cards of a page that have all fields, with every run
    of white space as one space."""
    reader = CardReader(card, fields)
    reader.feed(html)
    reader.close()
    texts = ([" ".join("".join(c.get(f, [])).split()) for f in fields] for c in reader.cards)
    return [t for t in texts if all(t)]


def product_cards(pages: DataFrame, card: str = "product-card", name: str = "product-name",
                  price: str = "product-price") -> DataFrame:
    """One row per complete card on ``pages`` (platform, html): platform,
    product_name in lower case, and price as a number."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(platform, *texts) for platform, html in zip(*(batch.column(i).to_pylist() for i in (0, 1)))
                    for texts in read_cards(html or "", card, [name, price])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ([], [], []))],
                                             ["platform", "product_name", "price"])

    found = pages.select("platform", "html").mapInArrow(read, "platform string, product_name string, price string")
    return found.select("platform", F.lower("product_name").alias("product_name"),
                        parse_price(F.col("price")).alias("price")).where("price IS NOT NULL")


def listing_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and price of every complete product card of the stored pages."""
    return product_cards(read_table(spark, data_dir, "listing_pages"))


def compare_prices(cards: DataFrame) -> DataFrame:
    """Prices of each product on each platform, and how far its mean lies
    above that of the cheapest platform."""
    prices = cards.groupBy("product_name", "platform").agg(
        F.count(F.lit(1)).alias("cards"), F.min("price").alias("min_price"), F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"))
    cheapest = F.min("avg_price").over(Window.partitionBy("product_name"))  # a product has a row for each platform
    return prices.withColumn("above_cheapest_pct", 100 * (F.try_divide("avg_price", cheapest) - 1))


def listing_price_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every product card of the stored pages under ``out_dir``, and
    compare prices between platforms."""
    target = f"{out_dir or run_folder(spark, 'listings')}/cards"
    write_table(listing_extraction(spark, data_dir), target)
    return compare_prices(spark.read.parquet(target))
