"""Disruption exposure: which shipments are due around a supply-chain event.

An event's anchor is the calendar date of its last bulletin update. Every
distinct shipment whose estimated arrival falls within a day of the anchor is
exposed, and is described by the event's first bulletins (every bulletin
published at the event's earliest publication time, ties included).

The wide bulletin text is attached only after the date match, and the
shipments are de-duplicated only after the band filter has reduced them to the
days some event covers (see :mod:`tradeflow.operators.bands`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import parse_double, parse_iso_date, strict_date_sql
from ..operators.bands import BAND_DAY, DAY_PARTS, date_band_join, expand_anchors
from ..operators.lineage import stored
from ..operators.relational import rows_at_extreme
from ..sources import catalog
from ..sources.tables import BILL_KEY, read_source
from .parties import shipment_parties_job

# The imports columns that describe a shipment in the exposure datasets.
SHIPMENT_COLUMNS = (
    "actual_date_of_arrival",
    "estimated_arrival_date",
    "master_bill_of_lading_number",
    "house_bill_of_lading_number",
    "foreign_port_of_lading",
    "place_of_receipt",
    "port_of_unlading",
    "product_keywords",
    "estimated_shipment_value",
    "total_weight",
    "total_weight_unit",
    "measurement",
    "measurement_unit",
)

# Bulletin columns as the exposure view publishes them.
BULLETIN_OUTPUT = (
    ("event_id", "event_id"),
    ("event_publication_date", "event_publication_date"),
    ("event_update_date", "event_update_date"),
    ("event_warroom_title", "event_warroom_title"),
    ("event_type", "event_type"),
    ("event_severity", "event_severity"),
    ("event_description", "event_description"),
    ("event_summary", "event_summary"),
    ("event_regions_potentially_affected", "regions_potentially_affected"),
    ("event_industries_potentially_affected", "industries_potentially_affected"),
    ("event_companies_potentially_affected", "companies_potentially_affected"),
    ("event_external_links", "event_external_links"),
    ("event_related_links", "event_related_links"),
    ("event_region_coordinates", "event_region_coordinates"),
)

# Shipment columns as the exposure view publishes them (arrival date dropped).
SHIPMENT_OUTPUT = tuple(
    (c, "products_potentially_affected" if c == "product_keywords" else c)
    for c in SHIPMENT_COLUMNS
    if c != "actual_date_of_arrival"
)

EXPOSURE_VIEW = "flat_imports_events"

ANCHOR_DATE = "anchor_date"
ARRIVAL_DAY = "arrival_day"


def event_spans(disruptions: DataFrame) -> DataFrame:
    """Per event: earliest publication and latest update, ignoring NULLs."""
    return disruptions.groupBy("event_id").agg(
        F.min("event_publication_date").alias("event_first_date"),
        F.max("event_update_date").alias("event_last_update_date"),
    )


def first_bulletins(disruptions: DataFrame) -> DataFrame:
    """Every bulletin published at its event's earliest publication time."""
    return rows_at_extreme(
        disruptions, ["event_id"], "event_publication_date", largest=False, keep_all_null=False
    )


def distinct_shipments(imports: DataFrame) -> DataFrame:
    """Distinct shipments over the 13 columns the exposure datasets use."""
    return imports.select(*SHIPMENT_COLUMNS).distinct()


def exposure_windows(disruptions: DataFrame, imports: DataFrame, days: int = 1) -> DataFrame:
    """Each event with a last update, paired with every distinct shipment due
    within ``days`` of the update's calendar date. Estimated arrival text that
    is not an ISO date fails the job."""
    anchors = event_spans(disruptions).where(F.col("event_last_update_date").isNotNull())
    shipments = imports.select(*SHIPMENT_COLUMNS)
    pairs = date_band_join(
        anchors,
        shipments,
        anchor="event_last_update_date",
        fact_day=parse_iso_date("estimated_arrival_date"),
        before=days,
        after=days,
        distinct_facts=True,
    )
    return pairs.select("event_id", "event_first_date", "event_last_update_date", *SHIPMENT_COLUMNS)


def disruption_exposure_sql(disruptions_rel: str, imports_rel: str, days: int = 1) -> str:
    """Spark SQL of the exposure view over two relations.

    Same plan shape as :func:`exposure_windows`: the band is expanded into
    days, imports are reduced to the covered days before the distinct, and each day's
    shipments are split into parts, because there are few days and all are heavy.

    There are far more pairs of bulletin and shipment than rows in either table, so
    pairs are formed last and never shuffled. The merge join goes through the
    shipments of a day once for each bulletin: a bulletin's long texts come in
    consecutive rows, which column files store once.
    """
    shipment_cols = ", ".join(SHIPMENT_COLUMNS)
    bulletin_cols = ", ".join(f"b.{src} AS {dst}" for src, dst in BULLETIN_OUTPUT)
    shipment_out = ", ".join(f"m.{src} AS {dst}" for src, dst in SHIPMENT_OUTPUT)
    return f"""
WITH spans AS (
  SELECT event_id,
         min(event_publication_date) AS first_published,
         max(event_update_date) AS last_updated
  FROM {disruptions_rel}
  GROUP BY event_id
),
anchors AS (
  SELECT event_id,
         explode(sequence(date_sub(to_date(last_updated), {days}),
                          date_add(to_date(last_updated), {days}))) AS band_day
  FROM spans
  WHERE last_updated IS NOT NULL
),
band_days AS (
  SELECT DISTINCT band_day FROM anchors
),
placed AS (
  SELECT /*+ REPARTITION(arrival_day, part) */ *
  FROM (
    SELECT *, CAST(pmod(xxhash64({shipment_cols}), {DAY_PARTS}) AS INT) AS part
    FROM (
      SELECT {shipment_cols}, {strict_date_sql("estimated_arrival_date")} AS arrival_day
      FROM {imports_rel}
    ) s
    LEFT SEMI JOIN band_days d ON s.arrival_day = d.band_day
  )
),
firsts AS (
  SELECT d.*
  FROM {disruptions_rel} d
  JOIN spans s ON d.event_id = s.event_id AND d.event_publication_date = s.first_published
),
day_parts AS (
  SELECT b.*, a.band_day, explode(sequence(0, {DAY_PARTS - 1})) AS day_part
  FROM firsts b JOIN anchors a ON b.event_id = a.event_id
)
SELECT /*+ MERGE(m) */ {bulletin_cols}, {shipment_out}
FROM day_parts b
JOIN (SELECT DISTINCT * FROM placed) m ON b.band_day = m.arrival_day AND b.day_part = m.part
"""


def publish_disruption_exposure(spark: SparkSession) -> DataFrame:
    """Publish ``harmonized.flat_imports_events`` over the raw layer."""
    sql = disruption_exposure_sql(
        catalog.qualified(catalog.RAW, "disruptions"), catalog.qualified(catalog.RAW, "imports")
    )
    return catalog.publish_view(spark, catalog.HARMONIZED, EXPOSURE_VIEW, sql)


def dated_events(disruptions: DataFrame) -> DataFrame:
    """Event spans with their anchor date. Events of one date share their
    shipments, so reports aggregate shipments once per date and meet the
    events only afterwards."""
    spans = event_spans(disruptions).where(F.col("event_last_update_date").isNotNull())
    return spans.withColumn(ANCHOR_DATE, F.to_date("event_last_update_date"))


def dated_exposure(events: DataFrame, imports: DataFrame, days: int = 1) -> DataFrame:
    """Each anchor date with every distinct shipment due within ``days`` of it:
    at most ``2 * days + 1`` rows a shipment, however many events there are."""
    return date_band_join(
        events.select(ANCHOR_DATE).distinct(),
        imports.select(*SHIPMENT_COLUMNS),
        anchor=ANCHOR_DATE,
        fact_day=parse_iso_date("estimated_arrival_date"),
        before=days,
        after=days,
        distinct_facts=True,
    )


def exposed_shipments(events: DataFrame, imports: DataFrame, days: int = 1) -> DataFrame:
    """The import rows due within ``days`` of any event's anchor date."""
    covered = expand_anchors(events, ANCHOR_DATE, days, days).select(BAND_DAY).distinct()
    keyed = imports.withColumn(BAND_DAY, parse_iso_date("estimated_arrival_date"))
    return keyed.join(F.broadcast(covered), BAND_DAY, "left_semi").drop(BAND_DAY)


def event_days(events: DataFrame, days: int = 1) -> DataFrame:
    """Each event with every day that lies within ``days`` of its anchor date."""
    return expand_anchors(events, ANCHOR_DATE, days, days).withColumnRenamed(BAND_DAY, ARRIVAL_DAY)


def bills_by_days(shipments: DataFrame, bill: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """How many bills (values of ``bill``) have exactly the same arrival days, per
    ``by``. Bills grow with the data; the sets of days they fall into hardly do."""
    days = F.sort_array(F.collect_set(ARRIVAL_DAY)).alias("arrival_days")
    return shipments.groupBy(*by, *bill).agg(days).groupBy(*by, "arrival_days").agg(F.count(F.lit(1)).alias("n"))


def bills_due(wanted: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per set of days in column ``days``, and per ``by``: the bills that arrive on
    any of them, from the counts of :func:`bills_by_days`.

    A bill counts at the first day that both sets have, so none counts twice and
    nothing has to be made distinct.
    """
    days = wanted.select("days").distinct().withColumn(ARRIVAL_DAY, F.explode("days"))
    first = F.array_min(F.array_intersect("days", "arrival_days"))
    return (
        days.join(counts.withColumn(ARRIVAL_DAY, F.explode("arrival_days")), ARRIVAL_DAY)
        .where(F.col(ARRIVAL_DAY) == first)
        .groupBy("days", *by)
        .agg(F.sum("n").alias("bills"))
    )


def _bulletin_events(disruptions: DataFrame, events: DataFrame) -> DataFrame:
    """The first bulletins of the events, with the anchor date."""
    return first_bulletins(disruptions).join(events.select("event_id", ANCHOR_DATE), "event_id")


def exposure_by_event(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Per event: exposed shipments, distinct masters and declared value."""
    events = dated_events(disruptions)
    totals = dated_exposure(events, imports).groupBy(ANCHOR_DATE).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("master_bill_of_lading_number").alias("masters"),
        F.sum(parse_double("estimated_shipment_value")).alias("total_value"),
    )
    return events.join(totals, ANCHOR_DATE).select("event_id", "shipments", "masters", "total_value")


def exposure_by_port(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Per port of unlading and event type: distinct events and masters."""
    events = dated_events(disruptions)
    typed = _bulletin_events(disruptions, events).select(ANCHOR_DATE, "event_type", "event_id")
    masters = dated_exposure(events, imports).select(
        ANCHOR_DATE, "port_of_unlading", "master_bill_of_lading_number"
    ).distinct()
    key = ["port_of_unlading", "event_type"]
    by_master = (
        masters.join(typed.select(ANCHOR_DATE, "event_type").distinct(), ANCHOR_DATE)
        .groupBy(*key)
        .agg(F.countDistinct("master_bill_of_lading_number").alias("masters"))
    )
    by_event = (
        masters.select(ANCHOR_DATE, "port_of_unlading").distinct()
        .join(typed, ANCHOR_DATE)
        .groupBy(*key)
        .agg(F.countDistinct("event_id").alias("events"))
    )
    return _side_by_side(by_event, by_master, key, ["events", "masters"])


def _side_by_side(left: DataFrame, right: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Two reports with the same keys as one; NULL keys match each other."""
    both = left.unionByName(right, allowMissingColumns=True)
    return both.groupBy(*key).agg(*[F.max(v).alias(v) for v in values])


def exposure_by_label(disruptions: DataFrame, imports: DataFrame, label: Column, name: str) -> DataFrame:
    """Per ``label`` of the first bulletins, as column ``name``: distinct exposed
    events, distinct exposed bills (master and house both present) and exposure
    rows (a shipment counts once for every bulletin and mention). Labels meet
    counts per day and per set of days, never single bills."""
    events = dated_events(disruptions)
    labels = _bulletin_events(disruptions, events).select("event_id", label.alias(name))
    shipments = exposed_shipments(events, imports.select(*SHIPMENT_COLUMNS)).distinct()
    day = parse_iso_date("estimated_arrival_date").alias(ARRIVAL_DAY)
    arrivals = stored(shipments.groupBy(day, *BILL_KEY).agg(F.count(F.lit(1)).alias("n")))
    around = event_days(events).select("event_id", ARRIVAL_DAY)
    rows = around.join(arrivals.groupBy(ARRIVAL_DAY).agg(F.sum("n").alias("n")), ARRIVAL_DAY)
    by_event = (
        labels.join(rows.groupBy("event_id").agg(F.sum("n").alias("n")), "event_id")
        .groupBy(name)
        .agg(F.countDistinct("event_id").alias("events"), F.sum("n").alias("exposure_rows"))
    )
    days = labels.join(rows, "event_id").groupBy(name).agg(F.sort_array(F.collect_set(ARRIVAL_DAY)).alias("days"))
    bills = bills_by_days(arrivals.where(" AND ".join(f"{k} IS NOT NULL" for k in BILL_KEY)), BILL_KEY)
    by_bill = days.join(bills_due(days, bills), "days").select(name, "bills")
    both = _side_by_side(by_event, by_bill, [name], ["events", "bills", "exposure_rows"])
    return both.withColumn("bills", F.coalesce("bills", F.lit(0).cast("long")))


def exposure_by_severity(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Exposure per event severity, case-folded and trimmed (bulletins write
    'High', 'high' and 'HIGH')."""
    return exposure_by_label(disruptions, imports, F.lower(F.trim("event_severity")), "severity")


# Separators of the affected-regions and affected-industries lists in bulletins.
REGION_SEPARATOR = "; |, "


def _listed(column: str) -> Column:
    """The items of a bulletin's list, without empty ones."""
    return F.explode(F.filter(F.split(column, REGION_SEPARATOR, -1), lambda item: item != ""))


def exposure_by_region(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Exposure per region named in the bulletins' affected-regions lists."""
    return exposure_by_label(disruptions, imports, _listed("event_regions_potentially_affected"), "region")


def exposure_by_industry(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Exposure per industry named in the bulletins' affected-industries lists."""
    return exposure_by_label(disruptions, imports, _listed("event_industries_potentially_affected"), "industry")


def exposure_by_week(disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Per week (starting Monday) of the events' anchor dates: events with any
    exposure, exposed (event, shipment) pairs and their declared value."""
    events = dated_events(disruptions)
    totals = dated_exposure(events, imports).groupBy(ANCHOR_DATE).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum(parse_double("estimated_shipment_value")).alias("value")
    )
    week = F.to_date(F.date_trunc("week", ANCHOR_DATE)).alias("anchor_week")
    return events.join(totals, ANCHOR_DATE).groupBy(week).agg(
        F.countDistinct("event_id").alias("events"),
        F.sum("shipments").alias("exposed_shipments"),
        F.sum("value").alias("total_value"),
    )


def exposed_consignees(windows: DataFrame, shipment_parties: DataFrame) -> DataFrame:
    """Per event and consignee: distinct exposed bills (master, house).

    Both sides are reduced to distinct keys before the join, so the join and
    the final count move one row per (event, bill) and (bill, consignee).
    """
    key = ["master_bill_of_lading_number", "house_bill_of_lading_number"]
    present = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull()
    exposed = windows.where(present).select("event_id", *key).distinct()
    consignees = shipment_parties.where(present).select(*key, "consignee_standardised_name").distinct()
    return (
        exposed.join(consignees, key, "inner")
        .groupBy("event_id", "consignee_standardised_name")
        .agg(F.count(F.lit(1)).alias("bills"))
    )


# ---------------------------------------------------------------- jobs


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "disruptions"), read_source(spark, source_dir, "imports")


def event_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per disruption event: first publication and last update."""
    return event_spans(read_source(spark, source_dir, "disruptions"))


def first_bulletins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bulletin published at its event's earliest publication time."""
    return first_bulletins(read_source(spark, source_dir, "disruptions"))


def distinct_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shipments over the columns the exposure datasets use."""
    return distinct_shipments(read_source(spark, source_dir, "imports"))


def exposure_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event paired with every distinct shipment due within a day of its last update."""
    return exposure_windows(*_sources(spark, source_dir))


def disruption_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register disruptions and imports, publish the exposure view, read it."""
    catalog.register_sources(spark, source_dir, names=("disruptions", "imports"), optional=())
    return publish_disruption_exposure(spark)


def exposure_by_event_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event: exposed shipments, distinct masters and declared value."""
    return exposure_by_event(*_sources(spark, source_dir))


def exposure_by_port_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port of unlading and event type: exposed events and masters."""
    return exposure_by_port(*_sources(spark, source_dir))


def exposure_by_severity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per case-folded event severity: exposed events, bills and exposure rows."""
    return exposure_by_severity(*_sources(spark, source_dir))


def exposure_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per affected region of the bulletins: exposed events, bills and exposure rows."""
    return exposure_by_region(*_sources(spark, source_dir))


def exposure_by_industry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per affected industry of the bulletins: exposed events, bills and exposure rows."""
    return exposure_by_industry(*_sources(spark, source_dir))


def exposure_by_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week of the anchor dates: exposed events, shipments and declared value."""
    return exposure_by_week(*_sources(spark, source_dir))


def exposed_consignees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event and consignee: exposed bills of lading."""
    windows = exposure_windows_job(spark, source_dir)
    return exposed_consignees(windows, shipment_parties_job(spark, source_dir))
