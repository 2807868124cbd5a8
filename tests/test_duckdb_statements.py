"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from mrrlake.queries import approx, history, marts, raw, duckdb_statement, duckdb_statement_names, streams
from tests.compare import diff, duckdb_over

MODULES = [raw, history, marts, approx, streams]

# Queries that build history from inputs whose odd copy holds two different
# rows for one key in one run: the job must refuse them.
REFUSE_CONFLICTS = {"backfill_history", "replay_extracts_into_history", "snapshot_subscriptions",
                    "start_history", "nightly_refresh"}


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", duckdb_statement_names())
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_duckdb_statement(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_over(data_dir).execute(duckdb_statement(name)).fetchall()
    actual = query(name)(spark, data_dir).collect()
    assert diff(actual, expected) == ""


@pytest.mark.parametrize("name", duckdb_statement_names())
def test_odd_rows(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    if name in REFUSE_CONFLICTS:
        with pytest.raises(Exception, match="two different rows in one run"):
            query(name)(spark, data_dir).collect()
        return
    expected = duckdb_over(data_dir).execute(duckdb_statement(name)).fetchall()
    actual = query(name)(spark, data_dir).collect()
    assert diff(actual, expected) == ""


def test_columns_follow_duckdb_statement(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    con = duckdb_over(data_dir)
    for name in duckdb_statement_names():
        cols = [d[0] for d in con.execute(duckdb_statement(name)).description]
        assert query(name)(spark, data_dir).columns == cols, name
