"""Reference SQL (DuckDB dialect) stating what the exact reports return.

Each file in ``sql/`` is named for the report it describes and reads the
tables as views named ``accidents``, ``weather_groups`` and
``accident_export_lines``.  The test suite runs them and compares the results
with the Spark reports.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
