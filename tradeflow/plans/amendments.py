"""What each amendment of a bill of lading changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import null_safe_match
from ..sources.tables import BILL_KEY, IMPORTS_COLUMNS, read_source

COMPARED = tuple(c for c in IMPORTS_COLUMNS if c != "run_date" and c not in BILL_KEY)


def filing_amendments(imports: DataFrame) -> DataFrame:
    """Per bill, filing date and column whose set of values differs from the
    bill's filing date before: both sets (NULL first, then ascending).

    Only bills with several filing dates are compared. Their values are collected
    as sets per date while rows are shuffled, so a bill with many rows arrives as
    one row for each date; a date's set is as large as the result has to be.
    """
    master, house = BILL_KEY
    filings = imports.where(F.col(master).isNotNull() & F.col("run_date").isNotNull())
    keys = [F.col(k).alias(f"__{k}") for k in BILL_KEY]
    amended = filings.groupBy(*keys).agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).where("a < b")
    filings = filings.join(amended, null_safe_match([(k, f"__{k}") for k in BILL_KEY]), "left_semi")
    # NULL is a value too, which sets would leave out.
    sets = [F.collect_set(F.struct(F.col(c).cast("string").alias("v"))).alias(c) for c in COMPARED]
    dated = filings.groupBy(*BILL_KEY, "run_date").agg(*sets)
    dated = dated.select(*BILL_KEY, "run_date", F.struct(*[F.sort_array(c)["v"].alias(c) for c in COMPARED]).alias("new"))
    # A bill has at most one row for each day of the calendar here.
    order = Window.partitionBy(*BILL_KEY).orderBy("run_date")
    pairs = dated.withColumns({"previous_run_date": F.lag("run_date").over(order), "old": F.lag("new").over(order)})
    columns = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_values"), F.col("new")[c].alias("new_values"))
            for c in COMPARED
        ]
    )
    changed = F.filter(columns, lambda c: ~c["old_values"].eqNullSafe(c["new_values"]))
    return pairs.where("previous_run_date IS NOT NULL").select(*BILL_KEY, "run_date", "previous_run_date", F.inline(changed))


def filing_amendments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per amendment of a bill and changed column: the earlier and the new values."""
    return filing_amendments(read_source(spark, source_dir, "imports"))
