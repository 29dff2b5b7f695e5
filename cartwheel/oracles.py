"""Reference SQL for the jobs whose result SQL can state.

Each ``.sql`` file in ``cartwheel/sql`` is named after the job it checks and reads the
tables as views under their own names (actions, shoppers, products, product_comments,
action_csv_lines, shopper_csv_bytes).
Tests run it with DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
