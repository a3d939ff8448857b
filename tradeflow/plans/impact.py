"""Whom disruptions hit: ports, consignees and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import parse_iso_date
from ..functions.text import WHITESPACE_CLASS, WHITESPACE_RUN
from ..operators.bands import date_band_join
from ..operators.lineage import stored
from ..operators.relational import null_safe_match
from ..sources.tables import BILL_KEY, read_source
from .exposure import ARRIVAL_DAY, bills_by_days, bills_due, dated_events, event_days, event_spans, exposed_shipments
from .parties import latest_imports, shipment_parties_job

MASTER, HOUSE = BILL_KEY

# Days compared before and from an event's first report.
IMPACT_DAYS = 14

# Legal forms that names of one company may or may not end with.
LEGAL_FORM = r"(^|[, ]+)(corp|inc|ltd|llc)[.]?\z"


def disruption_impact(disruptions: DataFrame, imports: DataFrame, days: int = IMPACT_DAYS) -> DataFrame:
    """Per event and port of unlading: distinct bills and mean delay of arrivals
    in the ``days`` before the event's first publication and in those from it on.

    A window counts a bill at its first arrival inside: the one with no earlier
    arrival of the bill since the window began. So arrivals are counted once per
    port, day and day of the bill's previous arrival, and windows add up counts.
    """
    arrival = F.col("actual_date_of_arrival")
    latest = latest_imports(imports).distinct().where(F.col(MASTER).isNotNull() & arrival.isNotNull())
    rows = latest.select(
        "port_of_unlading", *BILL_KEY, arrival.alias("day"), F.datediff(arrival, parse_iso_date("estimated_arrival_date")).alias("delay")
    )
    rows = stored(rows)
    bill = Window.partitionBy("port_of_unlading", *BILL_KEY).orderBy("day")
    arrivals = rows.drop("delay").distinct().withColumn("previous", F.lag("day").over(bill))
    bills = arrivals.groupBy("port_of_unlading", "day", "previous").agg(F.count(F.lit(1)).alias("bills"))
    delays = rows.groupBy("port_of_unlading", "day").agg(F.sum("delay").alias("delay"), F.count("delay").alias("delayed"))
    daily = bills.unionByName(delays, allowMissingColumns=True)
    events = event_spans(disruptions).select("event_id", F.to_date("event_first_date").alias("first_day")).where("first_day IS NOT NULL")
    near = date_band_join(events.select("first_day").distinct(), daily, "first_day", F.col("day"), before=days, after=days - 1)
    before = F.col("day") < F.col("first_day")
    since = F.when(before, F.date_sub("first_day", days)).otherwise(F.col("first_day"))
    new = F.when(F.col("previous").isNull() | (F.col("previous") < since), F.col("bills"))

    def mean(side: Column) -> Column:
        return F.sum(F.when(side, F.col("delay"))) / F.nullif(F.sum(F.when(side, F.col("delayed"))), F.lit(0))

    def count(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, new)), F.lit(0)).cast("long")

    ports = near.groupBy("first_day", "port_of_unlading").agg(
        count(before).alias("bills_before"),
        count(~before).alias("bills_after"),
        mean(before).alias("delay_before"),
        mean(~before).alias("delay_after"),
    )
    return events.join(ports, "first_day").drop("first_day")


def consignee_dependence(shipment_parties: DataFrame, disruptions: DataFrame, imports: DataFrame) -> DataFrame:
    """Per consignee: bills, shippers, the shipper with the greatest declared value
    (of equals the least name), its share, and bills exposed to any disruption."""
    consignee, shipper = "consignee_standardised_name", "shipper_standardised_name"
    rows = stored(
        shipment_parties.where(F.col(consignee).isNotNull() & F.col(shipper).isNotNull()).select(
            consignee, shipper, *BILL_KEY, "estimated_shipment_value"
        )
    )
    # Decimal sums are the same in every order.
    cents = F.round(F.sum(F.coalesce(F.col("estimated_shipment_value"), F.lit(0)).cast("decimal(28,6)")), 2)
    shippers = rows.groupBy(consignee, shipper).agg(cents.alias("value"))
    totals = shippers.groupBy(consignee).agg(
        F.count(F.lit(1)).alias("shippers"),
        F.min(F.struct((-F.col("value")).alias("rest"), F.col(shipper).alias("name"))).alias("main"),
        F.sum("value").alias("total"),
    )
    exposed = exposed_shipments(dated_events(disruptions), imports).where(F.col(MASTER).isNotNull())
    exposed = exposed.select(*[F.col(k).alias(f"__{k}") for k in BILL_KEY]).distinct().withColumn("exposed", F.lit(1))
    bills = rows.select(consignee, *BILL_KEY).distinct()
    bills = bills.join(exposed, null_safe_match([(k, f"__{k}") for k in BILL_KEY]), "left").groupBy(consignee).agg(
        F.count(F.lit(1)).alias("bills"), F.count("exposed").alias("exposed_bills")
    )
    share = -F.col("main.rest").cast("double") / F.nullif(F.col("total").cast("double"), F.lit(0.0))
    return totals.join(bills, consignee).select(
        consignee, "bills", "shippers", F.col("main.name").alias("main_shipper"), share.alias("main_share"), "exposed_bills"
    )


def company_name(name: Column) -> Column:
    """A company's name without what its spellings differ in: case, white space
    and one legal form at the end."""
    plain = F.regexp_replace(F.lower(name), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\\z", "")
    return F.regexp_replace(F.regexp_replace(plain, WHITESPACE_RUN, " "), LEGAL_FORM, "")


def exposure_by_company(disruptions: DataFrame, imports: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per company that bulletins list as affected: events with exposed bills,
    their distinct bills, and the catalog companies of that name.

    Companies and bills never meet: bills are first counted per set of arrival
    days, and companies add up the counts of the days around their events.
    """
    listed = disruptions.select(
        "event_id", F.explode(F.split("event_companies_potentially_affected", "[,;]", -1)).alias("name")
    )
    listed = listed.select("event_id", company_name(F.col("name")).alias("company_name")).where("company_name != ''").distinct()
    events = dated_events(disruptions)
    shipments = exposed_shipments(events, imports).where(F.col(MASTER).isNotNull())
    shipments = shipments.withColumn(ARRIVAL_DAY, parse_iso_date("estimated_arrival_date"))
    bills = stored(bills_by_days(shipments, BILL_KEY))
    arrivals = bills.select(F.explode("arrival_days").alias(ARRIVAL_DAY)).distinct()
    exposed = event_days(events).join(arrivals, ARRIVAL_DAY, "left_semi").select("event_id", ARRIVAL_DAY)
    names = stored(
        listed.join(exposed, "event_id")
        .groupBy("company_name")
        .agg(F.countDistinct("event_id").alias("events"), F.sort_array(F.collect_set(ARRIVAL_DAY)).alias("days"))
    )
    counts = bills_due(names, bills)
    known = suppliers.where(F.col("company_id").isNotNull()).select(
        "company_id", F.explode(F.array("company_name", "company_legal_name")).alias("name")
    )
    known = known.distinct().select("company_id", company_name(F.col("name")).alias("company_name"))
    known = known.groupBy("company_name").agg(F.sort_array(F.collect_set("company_id")).alias("catalog_company_ids"))
    none = F.array().cast("array<string>")
    return (
        names.join(counts, "days")
        .join(known, "company_name", "left")
        .select("company_name", "events", "bills", F.coalesce("catalog_company_ids", none).alias("catalog_company_ids"))
    )


# ---------------------------------------------------------------- jobs


def disruption_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event and port: arrivals and delays in the two weeks before and after its first report."""
    return disruption_impact(read_source(spark, source_dir, "disruptions"), read_source(spark, source_dir, "imports"))


def consignee_dependence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per consignee: its largest shipper's share, and how many of its bills were exposed to disruptions."""
    disruptions, imports = read_source(spark, source_dir, "disruptions"), read_source(spark, source_dir, "imports")
    return consignee_dependence(shipment_parties_job(spark, source_dir), disruptions, imports)


def exposure_by_company_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company listed in bulletins: exposed events and bills, and its entries in the supplier catalog."""
    return exposure_by_company(
        *[read_source(spark, source_dir, name) for name in ("disruptions", "imports", "suppliers")]
    )
