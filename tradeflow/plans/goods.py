"""Reports on kinds of goods: who else offers them, and what they usually cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import parse_double
from ..operators.lineage import stored
from ..operators.medians import exact_medians
from ..sources.tables import BILL_KEY, read_source
from .parties import latest_imports

# A group of prices needs this many rows before its outliers are reported.
LEAST_PRICES = 10

# Scores beyond this count as outliers. The factor makes the median deviation of
# normally distributed values comparable with their standard deviation.
OUTLIER_SCORE = 3.5
DEVIATION_FACTOR = 0.6745


def word_set(*texts: str) -> Column:
    """The distinct words of all texts, sorted: runs of ASCII letters and digits,
    lower-cased. NULL when a text is NULL."""
    pieces = F.split(F.concat_ws(" ", *texts), "[^A-Za-z0-9]+", -1)
    words = F.transform(F.filter(pieces, lambda w: w != ""), F.lower)
    present = F.lit(True)
    for text in texts:
        present = present & F.col(text).isNotNull()
    return F.when(present, F.sort_array(F.array_distinct(words)))


def catalog_coverage(imports: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per set of goods words: filings, and the catalog products and companies
    whose words include all of them.

    Products matter only by the words that any goods have, so they collapse to few
    different sets. Goods look for these under their rarest word alone and compare
    the rest there, so common words make no pairs.
    """
    texts = imports.where(F.col("product_keywords").isNotNull()).groupBy("product_keywords").agg(F.count(F.lit(1)).alias("n"))
    goods = stored(
        texts.groupBy(F.array_join(word_set("product_keywords"), " ").alias("goods"))
        .agg(F.sum("n").alias("filings"))
        .where("goods != ''")
    )
    wanted = goods.select("goods", F.explode(F.split("goods", " ")).alias("word"))
    products = suppliers.select(
        "product_url", "company_id", F.explode(word_set("product_headline", "company_keywords")).alias("word")
    )
    offers = stored(
        products.distinct()
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("product_url", "company_id")
        .agg(F.array_join(F.sort_array(F.collect_set("word")), " ").alias("offered"))
        .groupBy("offered", "company_id")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    sets = offers.select("offered").distinct().select("offered", F.explode(F.split("offered", " ")).alias("word"))
    known = sets.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    rarest = (
        wanted.join(known, "word", "left")
        .groupBy("goods")
        .agg(F.min(F.struct("sets", "word")).alias("least"), F.min(F.col("sets").isNotNull()).alias("offered_apart"))
        .where("offered_apart")
        .select("goods", F.col("least.word").alias("word"))
    )
    whole = F.size(F.array_except(F.split("goods", " "), F.split("offered", " "))) == 0
    found = (
        rarest.join(sets, "word")
        .where(whole)
        .join(offers, "offered")
        .groupBy("goods", "company_id")
        .agg(F.sum("products").alias("products"))
        .groupBy("goods")
        .agg(F.sum("products").alias("products"), F.count("company_id").alias("companies"))
    )
    return goods.join(found, "goods", "left").select(
        "goods", "filings", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("products", "companies")]
    )


def unit_price_outliers(imports: DataFrame) -> DataFrame:
    """Latest filings whose price per unit is far from the median of the same
    goods and unit, in medians of the distance between logarithms."""
    texts = ("product_keywords", "manifest_quantity_unit")
    latest = latest_imports(imports).distinct().where(F.col(texts[0]).isNotNull() & F.col(texts[1]).isNotNull())
    prices = latest.select(
        "run_date",
        *BILL_KEY,
        *texts,
        parse_double("estimated_shipment_value").alias("value"),
        parse_double("manifest_quantity").alias("quantity"),
    ).where("value > 0 AND quantity > 0")
    prices = prices.withColumns(
        {"price_per_unit": F.col("value") / F.col("quantity"), "kind": F.lower(texts[0]), "unit": F.lower(texts[1])}
    )
    prices = prices.drop("value", "quantity").withColumn("price", F.ln("price_per_unit"))
    kind = ["kind", "unit"]
    sizes = prices.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_PRICES).drop("n")
    prices = stored(prices.join(sizes, kind, "left_semi"))
    prices = prices.join(exact_medians(prices, kind, "price", "usual"), kind)
    distances = prices.withColumn("distance", F.abs(F.col("price") - F.col("usual")))
    spreads = exact_medians(distances, kind, "distance", "spread").where("spread >= 1e-9")
    scored = prices.join(spreads, kind).withColumn(
        "score", DEVIATION_FACTOR * (F.col("price") - F.col("usual")) / F.col("spread")
    )
    return scored.where(F.abs("score") > OUTLIER_SCORE).select(
        "run_date", *BILL_KEY, *texts, "price_per_unit", F.exp("usual").alias("median_price"), "score"
    )


# ---------------------------------------------------------------- jobs


def catalog_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per kind of imported goods: filings, and the catalog products and companies that offer it."""
    return catalog_coverage(read_source(spark, source_dir, "imports"), read_source(spark, source_dir, "suppliers"))


def unit_price_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest filings whose declared price per unit is far from what the same goods usually cost."""
    return unit_price_outliers(read_source(spark, source_dir, "imports"))
