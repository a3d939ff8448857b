"""Catalog of runnable jobs by name, and a command-line runner.

Every job takes ``(spark, source_dir)``: the folder holding one Parquet
dataset per raw source (``imports.parquet``, ``party.parquet``, ...).

    python -m tradeflow.jobs NAME SOURCE_DIR [--show N] [--output PATH]
    python -m tradeflow.jobs read_only_query SOURCE_DIR --sql "SELECT ..."
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import adhoc, amendments, analytics, conversations, delivery, exposure, goods, impact, ingest, keywords, metrics, parties, refresh
from .streaming import feeds, incremental

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "shipment_parties": parties.shipment_parties_job,
    "shipment_parties_as_of": parties.shipment_parties_as_of_job,
    "shipment_parties_count": parties.shipment_parties_count_job,
    "shipment_parties_changes": parties.shipment_parties_changes_job,
    "latest_imports": parties.latest_imports_job,
    "latest_parties": parties.latest_parties_job,
    "house_matches": parties.house_matches_job,
    "master_only_matches": parties.master_only_matches_job,
    "childless_masters": parties.childless_masters_job,
    "unmatched_imports": parties.unmatched_imports_job,
    "orphan_parties": parties.orphan_parties_job,
    "filing_versions": parties.filing_versions_job,
    "repeated_filings": parties.repeated_filings_job,
    "complete_party_filings": parties.complete_party_filings_job,
    "event_spans": exposure.event_spans_job,
    "first_bulletins": exposure.first_bulletins_job,
    "distinct_shipments": exposure.distinct_shipments_job,
    "exposure_windows": exposure.exposure_windows_job,
    "disruption_exposure": exposure.disruption_exposure_job,
    "exposure_by_event": exposure.exposure_by_event_job,
    "exposure_by_port": exposure.exposure_by_port_job,
    "exposed_consignees": exposure.exposed_consignees_job,
    "exposure_by_severity": exposure.exposure_by_severity_job,
    "exposure_by_week": exposure.exposure_by_week_job,
    "exposure_by_region": exposure.exposure_by_region_job,
    "exposure_by_industry": exposure.exposure_by_industry_job,
    "import_tokens": keywords.import_tokens_job,
    "supplier_tokens": keywords.supplier_tokens_job,
    "supplier_columns_renamed": keywords.supplier_columns_renamed_job,
    "import_keywords_reload": keywords.import_keywords_reload_job,
    "supplier_keywords_reload": keywords.supplier_keywords_reload_job,
    "import_keywords_indexed": keywords.import_keywords_indexed_job,
    "supplier_keywords_indexed": keywords.supplier_keywords_indexed_job,
    "import_keyword_counts": keywords.import_keyword_counts_job,
    "supplier_keyword_counts": keywords.supplier_keyword_counts_job,
    "catalog_overlap": keywords.catalog_overlap_job,
    "approx_top_keywords": keywords.approx_top_keywords_job,
    "supplier_search": keywords.supplier_search_job,
    "alternative_suppliers": keywords.alternative_suppliers_job,
    "supplier_concentration": keywords.supplier_concentration_job,
    "price_per_unit": metrics.price_per_unit_job,
    "weight_in_pounds": metrics.weight_in_pounds_job,
    "sql_functions": metrics.sql_functions_job,
    "shipment_metrics_refresh": metrics.shipment_metrics_refresh_job,
    "metrics_preview": metrics.metrics_preview_job,
    "value_by_port_month": analytics.value_by_port_month_job,
    "top_shippers_by_weight": analytics.top_shippers_by_weight_job,
    "shipper_consignee_lanes": analytics.shipper_consignee_lanes_job,
    "unit_price_by_unit": analytics.unit_price_by_unit_job,
    "arrival_delay_by_port": analytics.arrival_delay_by_port_job,
    "vessel_voyage_bills": analytics.vessel_voyage_bills_job,
    "monthly_lading_trend": analytics.monthly_lading_trend_job,
    "approx_distinct_shippers_by_port": analytics.approx_distinct_shippers_by_port_job,
    "approx_unit_price_quantiles": analytics.approx_unit_price_quantiles_job,
    "party_entity_groups": analytics.party_entity_groups_job,
    "weight_unit_mix": analytics.weight_unit_mix_job,
    "catalog_coverage": goods.catalog_coverage_job,
    "unit_price_outliers": goods.unit_price_outliers_job,
    "filing_amendments": amendments.filing_amendments_job,
    "disruption_impact": impact.disruption_impact_job,
    "consignee_dependence": impact.consignee_dependence_job,
    "exposure_by_company": impact.exposure_by_company_job,
    "extract_sql": conversations.extract_sql_job,
    "flag_write_statements": conversations.flag_write_statements_job,
    "query_gate": conversations.query_gate_job,
    "pair_turns": conversations.pair_turns_job,
    "drop_repeated_answers": conversations.drop_repeated_answers_job,
    "answered_questions": conversations.answered_questions_job,
    "conversation_stats": conversations.conversation_stats_job,
    "register_sources": adhoc.register_sources_job,
    "table_context": adhoc.table_context_job,
    "read_only_query": adhoc.read_only_query_job,
    "typed_imports": ingest.typed_imports_job,
    "refresh_datasets": refresh.refresh_datasets_job,
    "take_delivery": delivery.take_delivery,
    "import_keywords_change_feed": feeds.import_keywords_change_feed,
    "message_flags_stream": feeds.message_flags_stream,
    "imports_ingest_stream": feeds.imports_ingest_stream,
    "event_span_stream": feeds.event_span_stream,
    "shipment_parties_stream": incremental.shipment_parties_stream,
    "disruption_exposure_stream": incremental.disruption_exposure_stream,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one tradeflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    parser.add_argument("--sql", help="for read_only_query: the SQL to run over the published datasets")
    parser.add_argument(
        "--as-of", type=dt.datetime.fromisoformat, help="for shipment_metrics_refresh: the audit time instead of now"
    )
    args = parser.parse_args(argv)
    from .session import build_session

    spark = build_session(app_name=f"tradeflow-{args.job}")
    if args.job == "read_only_query" and args.sql:
        df = adhoc.read_only_query_job(spark, args.source_dir, args.sql)
    elif args.job == "shipment_metrics_refresh":
        df = metrics.shipment_metrics_refresh_job(spark, args.source_dir, args.as_of)
    else:
        df = JOBS[args.job](spark, args.source_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
