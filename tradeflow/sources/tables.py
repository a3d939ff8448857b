"""Raw source tables: their names, required columns and declared schemas.

Every job reads its inputs through :func:`read_source`, which checks that the
columns a job relies on are present and ignores any extra columns, so a source
that gains a column keeps working.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_NAMES = ("imports", "party", "disruptions", "suppliers", "messages")

# Auxiliary sources that are exposed when present but never read by a job.
OPTIONAL_SOURCE_NAMES = ("container", "cargo", "hazmat")

BILL_KEY = ("master_bill_of_lading_number", "house_bill_of_lading_number")

IMPORTS_COLUMNS = (
    "run_date",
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
    "measurement",
    "measurement_unit",
)

PARTY_COLUMNS = (
    "run_date",
    "master_bill_of_lading_number",
    "house_bill_of_lading_number",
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

DISRUPTION_COLUMNS = (
    "event_id",
    "event_publication_date",
    "event_update_date",
    "event_warroom_title",
    "event_type",
    "event_severity",
    "event_description",
    "event_summary",
    "event_regions_potentially_affected",
    "event_industries_potentially_affected",
    "event_companies_potentially_affected",
    "event_external_links",
    "event_related_links",
    "event_region_coordinates",
)

SUPPLIER_COLUMNS = (
    "product_headline",
    "product_description",
    "product_url",
    "company_id",
    "company_name",
    "company_legal_name",
    "company_main_country",
    "company_main_region",
    "company_main_city",
    "company_description",
    "company_website",
    "company_keywords",
    "company_emails",
    "company_phones",
    "company_facebook",
    "company_linkedin",
    "company_twitter",
    "company_instagram",
    "company_number_of_employees",
)

MESSAGE_COLUMNS = ("conv_id", "turn", "role", "content")

REQUIRED_COLUMNS = {
    "imports": IMPORTS_COLUMNS,
    "party": PARTY_COLUMNS,
    "disruptions": DISRUPTION_COLUMNS,
    "suppliers": SUPPLIER_COLUMNS,
    "messages": MESSAGE_COLUMNS,
}

_DATE_COLUMNS = {"run_date", "actual_date_of_arrival"}

# Declared schema of the raw imports feed: every value but the two filing
# dates arrives as text.
IMPORTS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c in _DATE_COLUMNS else T.StringType(), True)
        for c in IMPORTS_COLUMNS
    ]
)

PARTY_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "run_date" else T.StringType(), True)
        for c in PARTY_COLUMNS
    ]
)

DISRUPTIONS_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType(), False)]
    + [T.StructField(c, T.TimestampNTZType(), True) for c in DISRUPTION_COLUMNS[1:3]]
    + [T.StructField(c, T.StringType(), True) for c in DISRUPTION_COLUMNS[3:]]
)

SUPPLIERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SUPPLIER_COLUMNS[:-1]]
    + [T.StructField(SUPPLIER_COLUMNS[-1], T.LongType(), True)]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType(), False),
        T.StructField("turn", T.LongType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("content", T.StringType(), True),
    ]
)

SOURCE_SCHEMAS = {
    "imports": IMPORTS_SCHEMA,
    "party": PARTY_SCHEMA,
    "disruptions": DISRUPTIONS_SCHEMA,
    "suppliers": SUPPLIERS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
}


def source_path(source_dir: str, name: str) -> str:
    """Location of source ``name`` under ``source_dir`` (one Parquet dataset per source)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks a required column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def snake_case(name: str) -> str:
    """Lower snake case: ``"Company Number of Employees"`` gives
    ``company_number_of_employees``."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source: its required columns, in their declared order.

    Column names are taken in lower snake case, so a catalog exported with
    display names (``"Product Headline"``) reads the same. Fails when a
    required column is missing; extra columns are left out, so the scan reads
    only what jobs use.
    """
    df = spark.read.parquet(source_path(source_dir, name))
    if any(snake_case(c) != c for c in df.columns):
        df = df.toDF(*[snake_case(c) for c in df.columns])
    required = REQUIRED_COLUMNS.get(name)
    if not required:
        return df
    return require_columns(df, required, name).select(*required)
