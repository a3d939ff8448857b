"""Reports over shipment parties and shipment metrics.

All of them are grouped aggregates: Spark combines partial results inside each
task before the shuffle, so a port, lane or unit holding a large share of the
rows costs one partial row per task. Quantiles use the Greenwald-Khanna
summary, whose memory is fixed per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import parse_double
from ..functions.metrics import kg_to_pounds
from ..operators.components import connected_components
from ..operators.lineage import cut_lineage
from ..sources.tables import read_source
from .metrics import POUNDS, PRICE, metrics_frame_job
from .parties import latest_imports, shipment_parties_job

# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def value_by_port_month(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(
        "port_of_unlading", F.trunc("actual_date_of_arrival", "month").alias("arrival_month")
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("estimated_shipment_value").alias("total_value"),
        F.sum(POUNDS).alias("total_pounds"),
    )


def top_shippers_by_weight(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Shippers ranked by total pounds, ``rank = 1 +`` the number of shippers
    with a greater total, keeping every shipper of rank ``n`` or better.

    Without a global window: the ``n``-th greatest total is found with a
    distributed ordered limit, shippers at or above it are kept, and their
    ranks come from the at most ``n`` distinct totals among them.
    """
    # One row per shipper, stored once: both the threshold and the result
    # read it instead of recomputing the metrics.
    totals = cut_lineage(
        metrics.where(F.col("shipper_standardised_name").isNotNull())
        .groupBy("shipper_standardised_name")
        .agg(F.sum(POUNDS).alias("total_pounds"), F.count(F.lit(1)).alias("shipments"))
        .where(F.col("total_pounds").isNotNull())
    )
    nth = totals.select("total_pounds").orderBy(F.col("total_pounds").desc()).limit(n)
    threshold = nth.agg(F.min("total_pounds").alias("t")).first()["t"]
    if threshold is None:
        return totals.select(
            "shipper_standardised_name", "total_pounds", "shipments", F.lit(1).alias("rank")
        ).limit(0)
    kept = totals.where(F.col("total_pounds") >= F.lit(threshold))
    # At most n distinct totals survive, so this table and its window are tiny.
    per_total = kept.groupBy("total_pounds").agg(F.count(F.lit(1)).alias("names"))
    above = Window.orderBy(F.col("total_pounds").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_total.select(
        "total_pounds", (F.coalesce(F.sum("names").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return kept.join(F.broadcast(ranks), "total_pounds", "inner").select(
        "shipper_standardised_name", "total_pounds", "shipments", "rank"
    )


def shipper_consignee_lanes(parties: DataFrame) -> DataFrame:
    return parties.groupBy(
        "shipper_standardised_name", "consignee_standardised_name", "foreign_port_of_lading", "port_of_unlading"
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("estimated_shipment_value").alias("total_value"),
    )


def unit_price_by_unit(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col(PRICE).isNotNull())
        .groupBy("manifest_quantity_unit")
        .agg(
            F.count(F.lit(1)).alias("priced_rows"),
            F.avg(PRICE).alias("avg_price"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
        )
    )


def arrival_delay_by_port(parties: DataFrame) -> DataFrame:
    dated = parties.where(
        F.col("actual_date_of_arrival").isNotNull() & F.col("estimated_arrival_date").isNotNull()
    )
    delay = F.datediff("actual_date_of_arrival", "estimated_arrival_date")
    return dated.groupBy("port_of_unlading").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.avg(delay).alias("avg_delay_days"),
        F.avg(F.when(delay > 0, 1.0).otherwise(0.0)).alias("late_share"),
    )


def vessel_voyage_bills(latest: DataFrame) -> DataFrame:
    return latest.groupBy("vessel_name", "voyage_number").agg(
        F.countDistinct("master_bill_of_lading_number").alias("masters"),
        F.countDistinct("master_bill_of_lading_number", "house_bill_of_lading_number").alias("houses"),
        F.sum(parse_double("teu")).alias("total_teu"),
    )


def monthly_lading_trend(latest: DataFrame) -> DataFrame:
    """Distinct (master, house) per lading port and arrival month, a NULL house
    counting as a value: de-duplicate, then count."""
    month = F.trunc("actual_date_of_arrival", "month").alias("arrival_month")
    bills = (
        latest.where(F.col("master_bill_of_lading_number").isNotNull())
        .select("foreign_port_of_lading", month, "master_bill_of_lading_number", "house_bill_of_lading_number")
        .distinct()
    )
    return bills.groupBy("foreign_port_of_lading", "arrival_month").agg(
        F.count(F.lit(1)).alias("shipments")
    )


# Spellings of the same weight unit in the filings, and the unit each means.
WEIGHT_UNIT_SPELLINGS = {"KG": "KG", "KGS": "KG", "LB": "LB", "LBS": "LB"}


def weight_unit_mix(parties: DataFrame) -> DataFrame:
    """Per port of unlading and declared weight unit (spellings such as 'kg'
    and 'Kgs' folded to 'KG'): filings, declared weight, the pounds the
    metrics job reports (every weight read as kilograms) and the pounds the
    declared unit implies. The gap shows how much weight the metric misstates."""
    spelled = F.upper(F.trim("total_weight_unit"))
    mapping = F.create_map(*[F.lit(x) for kv in WEIGHT_UNIT_SPELLINGS.items() for x in kv])
    unit = F.coalesce(mapping[spelled], spelled).alias("weight_unit")
    as_kg = kg_to_pounds("total_weight")
    by_unit = F.when(unit == "LB", F.col("total_weight")).when(unit == "KG", as_kg)
    return parties.groupBy("port_of_unlading", unit).agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("total_weight").alias("declared_weight"),
        F.sum(as_kg).alias("reported_pounds"),
        F.sum(by_unit).alias("unit_pounds"),
    )


def approx_distinct_shippers_by_port(parties: DataFrame) -> DataFrame:
    """Distinct shippers per port of unlading.

    Counted exactly, in two aggregates (distinct (port, shipper) pairs, then a
    count per port): a sketch's error on ports with few shippers can exceed a
    5% bound, while the exact count always meets it and still spreads a busy
    port over many tasks.
    """
    pairs = parties.select("port_of_unlading", "shipper_standardised_name").distinct()
    return pairs.groupBy("port_of_unlading").agg(
        F.count("shipper_standardised_name").alias("shippers")
    )


def approx_unit_price_quantiles(metrics: DataFrame) -> DataFrame:
    q = F.percentile_approx(PRICE, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        metrics.where(F.col(PRICE).isNotNull())
        .groupBy("manifest_quantity_unit")
        .agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("q"))
        .select(
            "manifest_quantity_unit",
            "priced_rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def party_entity_groups(party: DataFrame) -> DataFrame:
    """Shipper names linked by a shared (address, zip code), grouped into
    connected components; ``group_id`` is the least name of the group."""
    name = "shipper_standardised_name"
    named = party.where(F.col(name).isNotNull())
    nodes = named.select(name).distinct()
    edges = named.where(
        F.col("shipper_address").isNotNull() & F.col("shipper_zip_code").isNotNull()
    ).select(name, F.struct("shipper_address", "shipper_zip_code").alias("site"))
    groups = connected_components(nodes, edges, node=name, group="site")
    return groups.select(name, F.col("component").alias("group_id"))


# ---------------------------------------------------------------- jobs


def value_by_port_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, declared value and pounds per port of unlading and arrival month."""
    return value_by_port_month(metrics_frame_job(spark, source_dir))


def top_shippers_by_weight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shippers of rank ten or better by total pounds, ties included."""
    return top_shippers_by_weight(metrics_frame_job(spark, source_dir))


def shipper_consignee_lanes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments and declared value per shipper, consignee and port pair."""
    return shipper_consignee_lanes(shipment_parties_job(spark, source_dir))


def unit_price_by_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-price count, mean, least and greatest per manifest quantity unit."""
    return unit_price_by_unit(metrics_frame_job(spark, source_dir))


def arrival_delay_by_port_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay and share of late arrivals per port of unlading."""
    return arrival_delay_by_port(shipment_parties_job(spark, source_dir))


def vessel_voyage_bills_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masters, house bills and TEU per vessel and voyage among the latest filings."""
    return vessel_voyage_bills(latest_imports(read_source(spark, source_dir, "imports")))


def monthly_lading_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct bills per lading port and arrival month among the latest filings."""
    return monthly_lading_trend(latest_imports(read_source(spark, source_dir, "imports")))


def weight_unit_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per port and weight unit: declared weight against the pounds the metric reports."""
    return weight_unit_mix(shipment_parties_job(spark, source_dir))


def approx_distinct_shippers_by_port_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct shippers per port of unlading."""
    return approx_distinct_shippers_by_port(shipment_parties_job(spark, source_dir))


def approx_unit_price_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile unit price per manifest quantity unit."""
    return approx_unit_price_quantiles(metrics_frame_job(spark, source_dir))


def party_entity_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipper names grouped into entities linked by shared address and zip code."""
    return party_entity_groups(read_source(spark, source_dir, "party"))
