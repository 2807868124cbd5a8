"""Ready-to-run queries over a folder of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns
its result. Queries that publish tables write them to a fresh folder under
the cluster's shared work root (``spark.checkpoint.dir``) and return what was
written. Some queries have a DuckDB statement of what they return, kept as
``<query>.sql`` beside this package's modules (see ``duckdb_statement``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_statement(name: str) -> str | None:
    """The DuckDB SQL that states what query ``name`` returns, if there is one."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
