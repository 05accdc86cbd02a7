"""Jobs: each reads the inputs from a folder of tables and runs an operator.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame, so a
scheduler, a notebook or a test can run it the same way. Jobs that store
results write under the session's shared checkpoint folder
(:func:`sparkrecon.sources.store.shared_dir`) unless given a folder.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of a job, by job name, over views named as the tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
