"""Datasets and reports built from the raw sources.

Each module holds pure DataFrame builders and ``*_job(spark, source_dir)``
functions that read the sources and return a lazy DataFrame. Beside them,
``sql/NAME.sql`` states in plain SQL what job NAME returns; the tests run that
SQL in DuckDB over the same Parquet files and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming jobs end with exactly the rows of a batch job, so they share its SQL.
SAME_RESULT_AS = {
    "import_keywords_change_feed": "import_keywords_reload",
    "imports_ingest_stream": "typed_imports",
    "event_span_stream": "event_spans",
}


def expected_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return (SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(SAME_RESULT_AS))
