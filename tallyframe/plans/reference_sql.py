"""DuckDB SQL that states the result of a query over the base tables
(registered as views under their table names). Used by the tests as an
independent statement of each query; one ``sql/<query>.sql`` file per query."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming jobs whose final table is the result of a batch query.
SAME_RESULT_AS = {
    "streaming_volume_by_symbol": "volume_by_symbol",
    "streaming_word_counts": "word_counts",
    "streaming_quote_drop_ingest": "quote_upsert",
}


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(SAME_RESULT_AS))
