"""Keyword catalogs of imports and suppliers, and the reports built on them.

The catalogs are map-only: each source row is tokenized by JVM string
functions and exploded in place, with no shuffle. Reloads write the new table
completely before switching to it (see :mod:`tradeflow.sources.store`).
Counting reports aggregate with partial combining, so a very frequent token
costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import parse_iso_date
from ..functions.text import punctuation_tokens, space_tokens
from ..operators.lineage import stored
from ..operators.ordinal import with_ordinal
from ..sources import catalog, store
from ..sources.tables import SUPPLIER_COLUMNS, read_source, snake_case
from .exposure import ANCHOR_DATE, ARRIVAL_DAY, dated_events, event_days, exposed_shipments

IMPORT_KEY_COLUMNS = ("run_date", "master_bill_of_lading_number", "house_bill_of_lading_number")
IMPORT_CATALOG = "imports_product_catalog"
SUPPLIER_CATALOG = "supplier_product_catalog"

# Bits of company tokens that a task spreads out and adds up at a time.
COUNTED_BITS = 1 << 22


def supplier_columns_renamed(suppliers: DataFrame) -> DataFrame:
    """The 19 supplier catalog columns under lower snake-case names
    (``"Product Headline"`` becomes ``product_headline``), values unchanged."""
    renamed = suppliers.toDF(*[snake_case(c) for c in suppliers.columns])
    return renamed.select(*SUPPLIER_COLUMNS)


def import_tokens(imports: DataFrame) -> DataFrame:
    """Per imports row: its bill key and the ordered space tokens of its keywords."""
    return imports.select(*IMPORT_KEY_COLUMNS, space_tokens("product_keywords").alias("tokens"))


def supplier_tokens(suppliers: DataFrame) -> DataFrame:
    """Per suppliers row: product URL, company and the ordered punctuation tokens
    of its headline and company keywords."""
    return suppliers.select(
        "product_url",
        "company_id",
        punctuation_tokens("product_headline", "company_keywords").alias("tokens"),
    )


def import_keywords(imports: DataFrame) -> DataFrame:
    """One row per imports row and keyword token; a NULL keyword text gives one
    row with a NULL token."""
    return imports.select(
        *IMPORT_KEY_COLUMNS,
        F.explode_outer(space_tokens("product_keywords")).alias("product_keywords"),
    )


def supplier_keywords(suppliers: DataFrame) -> DataFrame:
    """One row per supplier product and token, with the product's 19 columns;
    a product whose headline or company keywords are NULL gives no row."""
    s = supplier_columns_renamed(suppliers)
    return s.select(
        *SUPPLIER_COLUMNS,
        F.explode(punctuation_tokens("product_headline", "company_keywords")).alias(
            "product_keywords"
        ),
    )


def import_keywords_indexed(imports: DataFrame) -> DataFrame:
    """The import catalog with ``index``: the zero-based position of the token's
    source filing when filings are ordered by run date, master, house and
    keyword text (ascending, NULLs first)."""
    base = imports.select(*IMPORT_KEY_COLUMNS, "product_keywords")
    order = [F.col(c).asc_nulls_first() for c in (*IMPORT_KEY_COLUMNS, "product_keywords")]
    numbered = with_ordinal(base, order, name="index")
    return numbered.select(
        *IMPORT_KEY_COLUMNS,
        F.explode_outer(space_tokens("product_keywords")).alias("product_keywords"),
        "index",
    )


def supplier_keywords_indexed(suppliers: DataFrame) -> DataFrame:
    """The supplier catalog with ``index`` numbering exploded tokens over the
    products ordered by URL, company, headline and keywords (NULLs first). A
    product without text takes one number and gives no row."""
    s = supplier_columns_renamed(suppliers).withColumn(
        "__tokens", punctuation_tokens("product_headline", "company_keywords")
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in ("product_url", "company_id", "product_headline", "company_keywords")
    ]
    slots = F.when(F.col("__tokens").isNull(), F.lit(1)).otherwise(F.size("__tokens"))
    numbered = with_ordinal(s, order, name="__first", weight=slots)
    return numbered.select(
        *SUPPLIER_COLUMNS,
        F.posexplode("__tokens").alias("__piece", "product_keywords"),
        "__first",
    ).select(
        *SUPPLIER_COLUMNS,
        "product_keywords",
        (F.col("__first") + F.col("__piece")).cast("long").alias("index"),
    )


def import_keyword_counts(keywords: DataFrame) -> DataFrame:
    """Per non-empty token: catalog rows and distinct masters."""
    return (
        keywords.where(F.col("product_keywords").isNotNull() & (F.col("product_keywords") != ""))
        .groupBy("product_keywords")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            F.countDistinct("master_bill_of_lading_number").alias("masters"),
        )
    )


def supplier_keyword_counts(keywords: DataFrame) -> DataFrame:
    """Per non-empty token: catalog rows (products) and distinct companies."""
    return (
        keywords.where(F.col("product_keywords") != "")
        .groupBy("product_keywords")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.countDistinct("company_id").alias("companies"),
        )
    )


def catalog_overlap(import_counts: DataFrame, supplier_counts: DataFrame) -> DataFrame:
    """Tokens in both catalogs with the counts of each side."""
    return import_counts.select("product_keywords", "filings").join(
        supplier_counts, "product_keywords", "inner"
    )


def top_keywords(keywords: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent non-empty import tokens with their row counts.

    Counts are exact (a partially combined aggregate), which meets any error
    bound; the top ``n`` is taken with a distributed ordered limit.
    """
    counts = (
        keywords.where(F.col("product_keywords").isNotNull() & (F.col("product_keywords") != ""))
        .groupBy("product_keywords")
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    return counts.orderBy(F.col("filings").desc(), F.col("product_keywords").asc()).limit(n)


def search_words(phrase: str) -> list[str]:
    """Lower-cased words of a search phrase split at spaces (empty words dropped)."""
    return [w.lower() for w in phrase.split(" ") if w]


def supplier_search(suppliers: DataFrame, phrase: str) -> DataFrame:
    """Distinct (product URL, company) of products whose token set holds every
    word of ``phrase``. The test runs on each product's token array, before
    any explode."""
    s = supplier_columns_renamed(suppliers).withColumn(
        "__tokens", punctuation_tokens("product_headline", "company_keywords")
    )
    cond = F.lit(True)
    for w in search_words(phrase):
        cond = cond & F.array_contains("__tokens", w)
    return (
        s.where(F.col("__tokens").isNotNull() & cond)
        .select("product_url", "company_id", "company_name")
        .distinct()
    )


def company_dates(date_tokens: DataFrame, company_tokens: DataFrame, size: int) -> DataFrame:
    """``(company_id, bits)``: per company and token that any date has, the dates
    that have it, one bit for each of ``size`` dates."""
    bits = F.bitmap_construct_agg("number")
    token_dates = date_tokens.groupBy("token").agg(F.substr(bits, F.lit(1), F.lit((size + 7) // 8)).alias("bits"))
    return company_tokens.join(token_dates, "token").select("company_id", "bits")


def _best_companies(size: int, top: int):
    """Adds up sorted ``(company_id, bits)`` rows by company, and returns the ``top``
    companies of every date as ``(number, company_id, shared_tokens)``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, who = np.zeros((0, size), np.int64), np.zeros((0, size), object)
        last, shared = np.zeros(0, object), np.zeros((0, size), np.int64)

        def rank(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # Companies come in order, so of equals the first one stays ahead.
            counts = np.vstack([most, counts])
            ids = np.vstack([who, np.broadcast_to(ids[:, None], (len(ids), size))])
            order = np.argsort(-counts, axis=0, kind="stable")[:top]
            return np.take_along_axis(counts, order, 0), np.take_along_axis(ids, order, 0)

        step = max(1, COUNTED_BITS // max(size, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                bits = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(len(ids), -1)
                bits = np.unpackbits(bits, axis=1, count=size, bitorder="little")
                starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                ids, counts = ids[starts], np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
                if len(last) and last[0] == ids[0]:
                    counts[0] += shared[0]
                elif len(last):
                    ids, counts = np.append(last, ids), np.vstack([shared, counts])
                # The last company may go on in the next rows.
                last, shared = ids[-1:], counts[-1:]
                most, who = rank(ids[:-1], counts[:-1])
        most, who = rank(last, shared)
        place, number = np.nonzero(most)
        columns = [pa.array(number, pa.int64()), pa.array(who[place, number], pa.string()), pa.array(most[place, number])]
        yield pa.RecordBatch.from_arrays(columns, ["number", "company_id", "shared_tokens"])

    return best


def alternative_suppliers(
    events: DataFrame, imports: DataFrame, supplier_catalog: DataFrame, top: int = 5
) -> DataFrame:
    """Per event, the ``top`` companies sharing the most distinct keyword tokens
    with the event's exposed shipments (ties broken by company id).

    Events with the same anchor date share their shipments, so companies are
    ranked once per date and ``events`` (see :func:`.exposure.dated_events`)
    take the ranking of theirs. Nearly every company shares a token with nearly
    every date, so no such pairs are formed: a company's tokens carry their dates as
    bits, and a task adds them up company by company, keeping the best of each date.
    The bits of a token have room for 32,768 different dates.
    """
    dates = events.select(ANCHOR_DATE).distinct()
    dates = stored(dates.withColumn("number", F.row_number().over(Window.orderBy(ANCHOR_DATE)).cast("long") - 1))
    size = dates.count()
    day = parse_iso_date("estimated_arrival_date").alias(ARRIVAL_DAY)
    day_tokens = (
        exposed_shipments(events, imports)
        .select(day, F.explode(space_tokens("product_keywords")).alias("token"))
        .where(F.col("token") != "")
        .distinct()
    )
    date_tokens = event_days(dates).join(day_tokens, ARRIVAL_DAY).select("number", "token")
    company_tokens = (
        supplier_catalog.where(F.col("company_id").isNotNull() & (F.col("product_keywords") != ""))
        .select("company_id", F.col("product_keywords").alias("token"))
        .distinct()
    )
    by_company = company_dates(date_tokens, company_tokens, size).repartition("company_id").sortWithinPartitions("company_id")
    shared = by_company.mapInArrow(_best_companies(size, top), "number long, company_id string, shared_tokens long")
    ranking = Window.partitionBy("number").orderBy(F.col("shared_tokens").desc(), F.col("company_id").asc())
    ranked = shared.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
    return (
        events.join(dates.join(ranked, "number"), ANCHOR_DATE)
        .select("event_id", "company_id", "shared_tokens", F.col("rank").cast("int"))
    )


def supplier_concentration(shipments: DataFrame, supplier_catalog: DataFrame) -> DataFrame:
    """Per supplier country: companies and products whose catalog carries at
    least one keyword token of any exposed shipment, to show how concentrated
    the alternative supply is. Exposed tokens are de-duplicated first and
    matched with a semi-join, so no (shipment, product) pairs are formed."""
    exposed = (
        shipments.select(F.explode(space_tokens("product_keywords")).alias("product_keywords"))
        .where(F.col("product_keywords") != "")
        .distinct()
    )
    matching = supplier_catalog.join(exposed, "product_keywords", "left_semi")
    return matching.groupBy("company_main_country").agg(
        F.countDistinct("company_id").alias("companies"),
        F.countDistinct("product_url").alias("products"),
    )


# ---------------------------------------------------------------- stored catalogs


def reload_catalog(spark: SparkSession, rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Store ``rows`` as ``harmonized.NAME``, publish ``analytics.NAME`` over
    it, and return the stored table and the number of rows written."""
    stored, n = store.replace_table_counted(spark, rows, catalog.HARMONIZED, name)
    catalog.publish_view(
        spark, catalog.ANALYTICS, name, f"SELECT * FROM {catalog.qualified(catalog.HARMONIZED, name)}"
    )
    return stored, n


def reload_import_keywords(spark: SparkSession, imports: DataFrame) -> DataFrame:
    """Store ``harmonized.imports_product_catalog`` anew, publish its view in
    the analytics layer, and return the stored rows."""
    return reload_catalog(spark, import_keywords(imports), IMPORT_CATALOG)[0]


def reload_supplier_keywords(spark: SparkSession, suppliers: DataFrame) -> DataFrame:
    """Store ``harmonized.supplier_product_catalog`` anew, publish its view in
    the analytics layer, and return the stored rows."""
    return reload_catalog(spark, supplier_keywords(suppliers), SUPPLIER_CATALOG)[0]


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows inserted and deleted between two snapshots of one table, compared
    as multisets on all columns (NULL equal to NULL): a row present ``a``
    times before and ``b`` times after gives ``b - a`` 'insert' rows or
    ``a - b`` 'delete' rows.

    One aggregate over both snapshots counts each distinct row on each side;
    only the differences are expanded back into rows.
    """
    cols = before.columns
    tagged = before.select(*cols, F.lit(-1).alias("__side")).unionByName(
        after.select(*cols, F.lit(1).alias("__side"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("__side").alias("__net")).where(F.col("__net") != 0)
    return net.select(
        *cols,
        F.when(F.col("__net") > 0, "insert").otherwise("delete").alias("change_type"),
        F.explode(F.array_repeat(F.lit(0), F.abs(F.col("__net")).cast("int"))).alias("__copy"),
    ).drop("__copy")


# ---------------------------------------------------------------- jobs


def _imports(spark, source_dir):
    return read_source(spark, source_dir, "imports")


def _suppliers(spark, source_dir):
    return read_source(spark, source_dir, "suppliers")


def import_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per imports filing: the ordered space tokens of its product keywords."""
    return import_tokens(_imports(spark, source_dir))


def supplier_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier product: the ordered punctuation tokens of headline and company keywords."""
    return supplier_tokens(_suppliers(spark, source_dir))


def supplier_columns_renamed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier catalog's columns under lower snake-case names."""
    return supplier_columns_renamed(_suppliers(spark, source_dir))


def import_keywords_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the import keyword catalog, publish its view, return it."""
    return reload_import_keywords(spark, _imports(spark, source_dir))


def supplier_keywords_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the supplier keyword catalog, publish its view, return it."""
    return reload_supplier_keywords(spark, _suppliers(spark, source_dir))


def import_keywords_indexed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The import keyword catalog numbered by its source filing's position."""
    return import_keywords_indexed(_imports(spark, source_dir))


def supplier_keywords_indexed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier keyword catalog numbered over exploded tokens."""
    return supplier_keywords_indexed(_suppliers(spark, source_dir))


def import_keyword_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per import keyword token: catalog rows and distinct masters."""
    return import_keyword_counts(import_keywords(_imports(spark, source_dir)))


def supplier_keyword_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier keyword token: products and distinct companies."""
    return supplier_keyword_counts(supplier_keywords(_suppliers(spark, source_dir)))


def catalog_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens present in both keyword catalogs, with each side's counts."""
    return catalog_overlap(
        import_keyword_counts_job(spark, source_dir), supplier_keyword_counts_job(spark, source_dir)
    )


def approx_top_keywords_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred most frequent import keyword tokens."""
    return top_keywords(import_keywords(_imports(spark, source_dir)), 100)


def supplier_search_job(spark: SparkSession, source_dir: str, phrase: str = "Steel Pipe") -> DataFrame:
    """Supplier products whose tokens contain every word of a search phrase."""
    return supplier_search(_suppliers(spark, source_dir), phrase)


def supplier_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier country: companies and products carrying keywords of exposed shipments."""
    events = dated_events(read_source(spark, source_dir, "disruptions"))
    shipments = exposed_shipments(events, _imports(spark, source_dir))
    return supplier_concentration(shipments, supplier_keywords(_suppliers(spark, source_dir)))


def alternative_suppliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event, the five companies sharing most keywords with its exposed shipments."""
    events = dated_events(read_source(spark, source_dir, "disruptions"))
    offers = supplier_keywords(_suppliers(spark, source_dir))
    return alternative_suppliers(events, _imports(spark, source_dir), offers)
