"""Taking in a delivery of new source files.

The five published datasets change together. What they become is computed and
written first, beside what is in use; then all tables and views are switched.
A run that fails on the way leaves every dataset as it was.

Work follows the delivery: shipment parties are computed anew only for masters
with new filings, and the few whose hashes cannot be told from theirs. The metrics
of the others are copied with the new audit time, and keywords of filings known
before are copied too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import parse_iso_date
from ..operators.lineage import stored
from ..operators.slots import KeySlots
from ..sources import catalog, store
from ..sources.tables import BILL_KEY, read_source, source_path
from . import exposure, keywords, metrics, parties

DELIVERED = ("imports", "party", "disruptions", "suppliers")

REPORT_SCHEMA = "dataset string, rows_before long, added long, removed long, rows_after long, updated_at timestamp"

MASTER = BILL_KEY[0]


def _digest(columns) -> F.Column:
    """One short value for the values of all columns. NULLs are left out by name."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows added and removed between two states, compared as multisets."""
    digests = [rows.select(_digest(before.columns).alias("row")) for rows in (before, after)]
    kinds = keywords.snapshot_diff(*digests).groupBy("change_type").count().collect()
    found = {r[0]: r[1] for r in kinds}
    return found.get("insert", 0), found.get("delete", 0)


def _bulletins(disruptions: DataFrame, events: DataFrame, state: str) -> DataFrame:
    """First bulletins of the dated events, with how often each occurs."""
    firsts = exposure.first_bulletins(disruptions).join(events.select("event_id", exposure.ANCHOR_DATE), "event_id")
    bulletin = _digest([F.col(c) for c, _ in exposure.BULLETIN_OUTPUT])
    return firsts.groupBy(bulletin.alias("bulletin"), F.col(exposure.ANCHOR_DATE).alias(f"{state}_date")).agg(
        F.count(F.lit(1)).alias(f"{state}_times")
    )


def _shipment_counts(events: DataFrame, known: DataFrame, arrived: DataFrame | None) -> DataFrame:
    """``(day, old, new, shipments)``: how many shipments due on a day the exposure
    view shows ``old`` times before and ``new`` times after a delivery."""
    columns = exposure.SHIPMENT_COLUMNS
    filings = known.select(*columns, F.lit(1).alias("old"))
    if arrived is not None:
        filings = filings.unionByName(arrived.select(*columns, F.lit(0).alias("old")))
    due = parse_iso_date("estimated_arrival_date").alias("day")
    shown = _digest([F.col(c) for c, _ in exposure.SHIPMENT_OUTPUT]).alias("shipment")
    # Of a shipment's columns, the view leaves out the arrival date only.
    distinct = exposure.exposed_shipments(events, filings).groupBy(due, shown, "actual_date_of_arrival").agg(F.max("old").alias("old"))
    times = distinct.groupBy("day", "shipment").agg(F.sum("old").alias("old"), F.count(F.lit(1)).alias("new"))
    return times.groupBy("day", "old", "new").agg(F.count(F.lit(1)).alias("shipments"))


def exposure_changes(
    disruptions: tuple[DataFrame, DataFrame], known: DataFrame, arrived: DataFrame | None = None
) -> tuple[int, int, int]:
    """Rows of the exposure view before a delivery, added and removed by it, from
    the bulletins before and after, the imports known before and those that arrived.

    The view pairs bulletins with shipments. Bulletins that have the same dates
    and numbers in both states change alike, and so do the shipments of a day that
    are shown equally often. Only the numbers of both are paired.
    """
    events = {state: stored(exposure.dated_events(rows)) for state, rows in zip(("old", "new"), disruptions)}
    old, new = (_bulletins(rows, events[state], state) for state, rows in zip(events, disruptions))
    kind = ["old_date", "old_times", "new_date", "new_times"]
    kinds = old.join(new, "bulletin", "full").groupBy(*kind).agg(F.count(F.lit(1)).alias("bulletins"))
    around = {state: F.sequence(F.date_sub(f"{state}_date", 1), F.date_add(f"{state}_date", 1)) for state in events}
    none = F.array().cast("array<date>")
    days = F.array_union(*[F.coalesce(dates, none) for dates in around.values()])
    counts = _shipment_counts(events["old"].unionByName(events["new"]), known, arrived)
    paired = kinds.withColumn("day", F.explode(days)).join(counts, "day")
    shown = {
        state: F.when(F.array_contains(dates, F.col("day")), F.col(f"{state}_times") * F.col(state)).otherwise(0)
        for state, dates in around.items()
    }
    pairs, gained = F.col("bulletins") * F.col("shipments"), shown["new"] - shown["old"]
    total = paired.agg(
        F.sum(pairs * shown["old"]), F.sum(pairs * F.greatest(gained, F.lit(0))), F.sum(pairs * F.greatest(-gained, F.lit(0)))
    ).first()
    return tuple(int(n or 0) for n in total)


def take_delivery(spark: SparkSession, delivery_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Add the sources in ``delivery_dir`` (``imports``, ``party``, ``disruptions``
    and ``suppliers``, each if present) to the raw layer, bring the five published
    datasets up to date, and report per dataset how its rows changed.

    The datasets have to be published already. ``as_of`` is the audit time (now
    unless given). The files stay where they are. A folder that was taken in
    before brings nothing new.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    before = {name: catalog.raw_table(spark, name) for name in DELIVERED}
    arrived, views = {}, {}
    for name in DELIVERED:
        path, text = source_path(delivery_dir, name), store.view_text(spark, catalog.RAW, name)
        file = f"parquet.{catalog.quote(path)}"
        if file not in text and catalog.path_exists(spark, path):
            arrived[name] = read_source(spark, delivery_dir, name)
            columns = ", ".join(map(catalog.quote, before[name].columns))
            views[catalog.RAW, name] = f"{text} UNION ALL SELECT {columns} FROM {file}"
    after = {name: rows.unionByName(arrived[name]) if name in arrived else rows for name, rows in before.items()}
    report, tables = {}, {}

    # Shipment parties and their metrics change only for masters with new filings.
    # The metrics hold the shipment parties as they were.
    key = (catalog.ANALYTICS, metrics.METRICS_TABLE)
    current = spark.table(catalog.qualified(*key))
    rows_before = current.count()
    fresh = [arrived[name].select(MASTER) for name in ("imports", "party") if name in arrived]
    fresh = KeySlots(fresh[0].unionByName(fresh[-1]) if fresh else before["imports"].select(MASTER).limit(0), MASTER)
    renewed = parties.shipment_parties_frame(*[fresh.inside(after[name]) for name in ("imports", "party")])
    kept = fresh.outside(current).withColumn(metrics.UPDATED_AT, F.lit(as_of).cast("timestamp"))
    tables[key], _ = store.write_version(spark, kept.unionByName(metrics.add_metrics(renewed, as_of)), *key)
    states = (current, spark.read.schema(current.schema).parquet(tables[key]))
    added, removed = changed_rows(*[fresh.inside(rows).select(*parties.SHIPMENT_PARTIES_COLUMNS) for rows in states])
    report["shipment_parties"] = report[metrics.METRICS_TABLE] = rows_before, added, removed

    bulletins = (before["disruptions"], after["disruptions"])
    report[exposure.EXPOSURE_VIEW] = exposure_changes(bulletins, before["imports"], arrived.get("imports"))

    for source, name, tokens in (
        ("imports", keywords.IMPORT_CATALOG, keywords.import_keywords),
        ("suppliers", keywords.SUPPLIER_CATALOG, keywords.supplier_keywords),
    ):
        key = (catalog.HARMONIZED, name)
        current = spark.table(catalog.qualified(*key))
        rows_before = rows_after = current.count()
        if source in arrived:
            tables[key], rows_after = store.write_version(spark, current.unionByName(tokens(arrived[source])), *key)
        report[name] = rows_before, rows_after - rows_before, 0

    store.switch_together(spark, tables, views)
    rows = [(name, n, plus, minus, n + plus - minus, as_of) for name, (n, plus, minus) in report.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
