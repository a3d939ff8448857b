"""Shipment parties: each bill of lading's latest filing matched to its latest
shipper and consignee filing, plus the reconciliation reports around it.

Plan shape (at any scale):

* "latest filing per bill" is an aggregate of the greatest run date per
  (master, house), partially combined before its shuffle, joined back on the
  bill and compared by date.
* Whole filings are the bulk of the data, so each is shuffled once, by its bill:
  keeping the latest ones, matching imports with parties and removing duplicates
  all work on that placing. A master with many house bills spreads over tasks; the
  filings of a single bill share one, where they are sorted on disk if need be.
* NULL masters never match, so they are dropped before anything shuffles.
* Only imports without a house number can belong to masters without house
  bills; these and the parties of such masters are placed by master.
* The reports on parts of the view (latest filings, house matches) join in several
  steps, which lets adaptive execution split a heavy bill or master.
* Text numbers and dates are converted on the import side before the joins;
  a present value that does not parse fails the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import parse_columns, strict_date_sql, strict_double_sql
from ..operators.relational import (
    childless_keys,
    duplicate_groups,
    latest_per_key,
    match_on_keys,
    match_on_parent,
    with_key_in,
)
from ..sources import catalog
from ..sources.tables import BILL_KEY, read_source

MASTER, HOUSE = BILL_KEY

# The import columns a shipment-party row carries, in output order.
SHIPMENT_IMPORT_COLUMNS = (
    "actual_date_of_arrival",
    "master_bill_of_lading_number",
    "house_bill_of_lading_number",
    "bill_of_lading_type",
    "estimated_arrival_date",
    "estimated_shipment_value",
    "place_of_receipt",
    "product_keywords",
    "foreign_port_of_destination",
    "foreign_port_of_lading",
    "port_of_destination",
    "port_of_unlading",
    "voyage_number",
    "vessel_name",
    "vessel_country",
    "manifest_quantity",
    "manifest_quantity_unit",
    "teu",
    "total_weight",
    "total_weight_unit",
)

# The party columns a shipment-party row carries, in output order.
SHIPMENT_PARTY_COLUMNS = (
    "shipper_name",
    "shipper_standardised_name",
    "shipper_address",
    "shipper_city",
    "shipper_state_province",
    "shipper_country",
    "shipper_zip_code",
    "consignee_name",
    "consignee_standardised_name",
    "consignee_address",
    "consignee_city",
    "consignee_state",
    "consignee_zip_code",
)

SHIPMENT_PARTIES_COLUMNS = SHIPMENT_IMPORT_COLUMNS + SHIPMENT_PARTY_COLUMNS

# Text columns of imports that shipment parties carry as numbers and dates.
NUMBER_COLUMNS = ("estimated_shipment_value", "manifest_quantity", "teu", "total_weight")
DATE_COLUMNS = ("estimated_arrival_date",)

SHIPMENT_PARTIES_VIEW = "shipment_parties"


# ---------------------------------------------------------------- frames


def latest_imports(imports: DataFrame) -> DataFrame:
    """Every imports row with its bill's greatest run date (ties, repeats and
    all-NULL-date bills kept; NULL bill keys group together)."""
    return latest_per_key(imports, BILL_KEY, "run_date")


def latest_parties(party: DataFrame) -> DataFrame:
    """Every party row with its bill's greatest run date, as for imports."""
    return latest_per_key(party, BILL_KEY, "run_date")


def typed_shipment_imports(imports: DataFrame) -> DataFrame:
    """The 20 shipment columns of imports filings, numbers and dates typed."""
    return parse_columns(
        imports.select(*SHIPMENT_IMPORT_COLUMNS), doubles=NUMBER_COLUMNS, dates=DATE_COLUMNS
    )


def house_matches(latest_imp: DataFrame, latest_par: DataFrame) -> DataFrame:
    """Latest imports paired with latest parties of the same non-NULL master
    and house; multiplicity kept."""
    imp = typed_shipment_imports(latest_imp)
    par = latest_par.select(MASTER, HOUSE, *SHIPMENT_PARTY_COLUMNS)
    return match_on_keys(imp, par, BILL_KEY).select(*SHIPMENT_PARTIES_COLUMNS)


def childless_masters(imports: DataFrame) -> DataFrame:
    """Masters (NULL one group) none of whose filings carries a house number."""
    return childless_keys(imports, MASTER, HOUSE)


def master_only_matches(latest_imp: DataFrame, latest_par: DataFrame) -> DataFrame:
    """Each latest import of a non-NULL house-less master paired with every
    latest party filing of that master, whatever the party's house."""
    imp = typed_shipment_imports(latest_imp)
    par = latest_par.select(*BILL_KEY, *SHIPMENT_PARTY_COLUMNS)
    return match_on_parent(imp, par, MASTER, HOUSE).select(*SHIPMENT_PARTIES_COLUMNS)


def shipment_parties_frame(imports: DataFrame, party: DataFrame) -> DataFrame:
    """Shipment parties of two frames: the query of the published view over them."""
    # The query's own braces are doubled, because the frames are put in by format fields.
    sql = shipment_parties_sql("@imports", "@party").replace("{", "{{").replace("}", "}}")
    sql = sql.replace("@imports", "{imports}").replace("@party", "{party}")
    return imports.sparkSession.sql(sql, imports=imports, party=party)


def unmatched_imports(imports: DataFrame, party: DataFrame) -> DataFrame:
    """Latest imports filings that produced no shipment-party row.

    The party key sets come straight from ``party``: keeping the latest filing
    of a bill never removes the bill, so the keys are the same either way.
    """
    li = latest_imports(imports)
    party_bills = (
        party.where(F.col(MASTER).isNotNull() & F.col(HOUSE).isNotNull())
        .select(MASTER, HOUSE)
        .distinct()
    )
    party_masters = party.where(F.col(MASTER).isNotNull()).select(MASTER).distinct()
    fallback_masters = (
        childless_masters(imports).where(F.col(MASTER).isNotNull()).join(party_masters, MASTER, "left_semi")
    )
    unpaired = li.join(party_bills, [MASTER, HOUSE], "left_anti")
    return with_key_in(unpaired, fallback_masters, MASTER, "left_anti").select(*li.columns)


def orphan_parties(imports: DataFrame, party: DataFrame) -> DataFrame:
    """Party rows whose master is NULL or appears in no imports row."""
    masters = imports.where(F.col(MASTER).isNotNull()).select(MASTER).distinct()
    return with_key_in(party, masters, MASTER, "left_anti").select(*party.columns)


def filing_versions(imports: DataFrame) -> DataFrame:
    """Per bill: filings, distinct run dates, first and last run date, and
    whether more than one row carries the last run date.

    Two aggregates, both combined before their shuffles: rows per (bill, run
    date), then per bill with the count at the greatest run date.
    """
    per_date = imports.groupBy(MASTER, HOUSE, "run_date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy(MASTER, HOUSE).agg(
        F.sum("n").cast("bigint").alias("filings"),
        F.count("run_date").cast("bigint").alias("run_dates"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.coalesce(F.max_by("n", "run_date") > 1, F.lit(False)).alias("latest_tied"),
    )


def complete_party_filings(party: DataFrame) -> DataFrame:
    """Party rows with a value in every column (empty text counts as a value)."""
    return party.na.drop(how="any")


def repeated_filings(imports: DataFrame) -> DataFrame:
    """Distinct imports rows occurring more than once, with their copy count."""
    return duplicate_groups(imports, "copies")


# ---------------------------------------------------------------- view SQL


def _typed_import_select(alias: str) -> str:
    parts = []
    for c in SHIPMENT_IMPORT_COLUMNS:
        ref = f"{alias}.{c}"
        if c in NUMBER_COLUMNS:
            parts.append(f"{strict_double_sql(ref)} AS {c}")
        elif c in DATE_COLUMNS:
            parts.append(f"{strict_date_sql(ref)} AS {c}")
        else:
            parts.append(ref)
    return ",\n    ".join(parts)


def _is_latest(filing: str, last: str) -> str:
    """Whether date ``filing`` is ``last``, its bill's greatest one. Written as a
    comparison, so that the join's only keys are those of the bill."""
    return f"coalesce({filing} >= {last}, {last} IS NULL)"


# The two kinds of rows of the view: matched by house bill, and by master alone.
PAIRS = ("house_pairs", "master_pairs")


def shipment_parties_sql(imports_rel: str, party_rel: str, pairs: Sequence[str] = PAIRS) -> str:
    """Spark SQL of the shipment-parties view over two relations (table names
    or parenthesised subqueries) with the imports and party columns.

    Whole filings are shuffled once, by bill: picking the latest ones, matching
    them and removing duplicates all need the same placing. Only filings of
    masters without house bills are placed by master. ``pairs`` names the kinds of
    rows to return."""
    party_cols = ", ".join(f"p.{c}" for c in SHIPMENT_PARTY_COLUMNS)
    return f"""
WITH house_imports AS (
  SELECT * FROM {imports_rel} WHERE {MASTER} IS NOT NULL AND {HOUSE} IS NOT NULL
),
house_parties AS (
  SELECT * FROM {party_rel} WHERE {MASTER} IS NOT NULL AND {HOUSE} IS NOT NULL
),
import_latest_dates AS (
  SELECT {MASTER} AS k_master, {HOUSE} AS k_house, max(run_date) AS k_run_date
  FROM house_imports GROUP BY {MASTER}, {HOUSE}
),
party_latest_dates AS (
  SELECT {MASTER} AS k_master, {HOUSE} AS k_house, max(run_date) AS k_run_date
  FROM house_parties GROUP BY {MASTER}, {HOUSE}
),
childless_masters AS (
  SELECT {MASTER} AS k_master, max(run_date) AS k_run_date
  FROM {imports_rel} WHERE {MASTER} IS NOT NULL GROUP BY {MASTER} HAVING count({HOUSE}) = 0
),
house_pairs AS (
  SELECT DISTINCT i.*, {party_cols}
  FROM (
    SELECT
    {_typed_import_select("i")}
    FROM house_imports i JOIN import_latest_dates t
      ON i.{MASTER} = t.k_master AND i.{HOUSE} = t.k_house AND {_is_latest("i.run_date", "t.k_run_date")}
  ) i
  JOIN (
    SELECT p.* FROM house_parties p JOIN party_latest_dates t
      ON p.{MASTER} = t.k_master AND p.{HOUSE} = t.k_house AND {_is_latest("p.run_date", "t.k_run_date")}
  ) p ON i.{MASTER} = p.{MASTER} AND i.{HOUSE} = p.{HOUSE}
),
fallback_parties AS (
  SELECT p.{MASTER}, {party_cols}
  FROM house_parties p
  JOIN (
    SELECT d.* FROM party_latest_dates d LEFT SEMI JOIN childless_masters c ON d.k_master = c.k_master
  ) t ON p.{MASTER} = t.k_master AND p.{HOUSE} = t.k_house AND {_is_latest("p.run_date", "t.k_run_date")}
  UNION ALL
  SELECT p.{MASTER}, {party_cols}
  FROM (SELECT * FROM {party_rel} WHERE {MASTER} IS NOT NULL AND {HOUSE} IS NULL) p
  JOIN (
    SELECT {MASTER} AS k_master, max(run_date) AS k_run_date
    FROM {party_rel} WHERE {MASTER} IS NOT NULL AND {HOUSE} IS NULL GROUP BY {MASTER}
  ) t ON p.{MASTER} = t.k_master AND {_is_latest("p.run_date", "t.k_run_date")}
),
master_pairs AS (
  SELECT DISTINCT i.*, {party_cols}
  FROM (
    SELECT
    {_typed_import_select("i")}
    FROM (SELECT * FROM {imports_rel} WHERE {MASTER} IS NOT NULL AND {HOUSE} IS NULL) i
    JOIN childless_masters c
      ON i.{MASTER} = c.k_master AND {_is_latest("i.run_date", "c.k_run_date")}
  ) i
  JOIN fallback_parties p ON i.{MASTER} = p.{MASTER}
)
{" UNION ALL ".join(f"SELECT * FROM {kind}" for kind in pairs)}
"""


def publish_shipment_parties(spark: SparkSession) -> DataFrame:
    """Publish ``harmonized.shipment_parties`` over the raw layer and return it."""
    sql = shipment_parties_sql(
        catalog.qualified(catalog.RAW, "imports"), catalog.qualified(catalog.RAW, "party")
    )
    return catalog.publish_view(spark, catalog.HARMONIZED, SHIPMENT_PARTIES_VIEW, sql)


def shipment_parties_as_of_sql(as_of: dt.date, pairs: Sequence[str] = PAIRS) -> str:
    """Shipment parties over the filings made on or before ``as_of``."""
    day = as_of.isoformat()
    imp = f"(SELECT * FROM {catalog.qualified(catalog.RAW, 'imports')} WHERE run_date <= DATE'{day}')"
    par = f"(SELECT * FROM {catalog.qualified(catalog.RAW, 'party')} WHERE run_date <= DATE'{day}')"
    return shipment_parties_sql(imp, par, pairs)


# ---------------------------------------------------------------- jobs


def _sources(spark: SparkSession, source_dir: str) -> None:
    catalog.register_sources(spark, source_dir, names=("imports", "party"), optional=())


def shipment_parties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register imports and party, publish the shipment-parties view, read it."""
    _sources(spark, source_dir)
    return publish_shipment_parties(spark)


def shipment_parties_as_of_job(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Shipment parties as they stood on ``as_of``, from the filings made by then."""
    _sources(spark, source_dir)
    return spark.sql(shipment_parties_as_of_sql(as_of))


def shipment_parties_changes_job(
    spark: SparkSession,
    source_dir: str,
    before: dt.date = dt.date(2024, 6, 30),
    after: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Shipment-party rows added and removed between the state as of
    ``before`` and the state as of ``after`` (amended and new filings), as
    multiset differences tagged 'insert' or 'delete'.

    No row is of both kinds of pairs. Within a kind, both states are placed alike, so
    they are compared where they are, without another shuffle."""
    from .keywords import snapshot_diff

    _sources(spark, source_dir)
    changes = [
        snapshot_diff(*[spark.sql(shipment_parties_as_of_sql(day, [kind])) for day in (before, after)]) for kind in PAIRS
    ]
    return changes[0].unionByName(changes[1])


def shipment_parties_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the shipment-parties view (what the metrics job reports
    before storing)."""
    return shipment_parties_job(spark, source_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def latest_imports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imports filings carrying their bill's latest run date (ties and repeats kept)."""
    return latest_imports(read_source(spark, source_dir, "imports"))


def latest_parties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party filings carrying their bill's latest run date (ties and repeats kept)."""
    return latest_parties(read_source(spark, source_dir, "party"))


def _latest_pair(spark, source_dir):
    present = F.col(MASTER).isNotNull()
    li = latest_imports(read_source(spark, source_dir, "imports").where(present))
    lp = latest_parties(read_source(spark, source_dir, "party").where(present))
    return li, lp


def house_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest imports paired with latest parties of the same master and house bill."""
    return house_matches(*_latest_pair(spark, source_dir))


def master_only_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest imports of house-less masters paired with every latest party of the master."""
    return master_only_matches(*_latest_pair(spark, source_dir))


def childless_masters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masters none of whose filings carries a house bill number."""
    return childless_masters(read_source(spark, source_dir, "imports"))


def unmatched_imports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest imports filings that produced no shipment-party row."""
    return unmatched_imports(
        read_source(spark, source_dir, "imports"), read_source(spark, source_dir, "party")
    )


def orphan_parties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party filings whose master bill appears in no imports filing."""
    return orphan_parties(
        read_source(spark, source_dir, "imports"), read_source(spark, source_dir, "party")
    )


def filing_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bill: filings, distinct run dates, first and last run date, tie at the last."""
    return filing_versions(read_source(spark, source_dir, "imports"))


def complete_party_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party filings with a value in every column."""
    return complete_party_filings(read_source(spark, source_dir, "party"))


def repeated_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imports rows filed more than once, identical in every column, with their copies."""
    return repeated_filings(read_source(spark, source_dir, "imports"))
