"""The command line lists every query with its summary."""

from mrrlake.__main__ import main
from mrrlake.queries.catalog import all_queries


def test_list(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(all_queries())
    assert any(line.startswith("monthly_mrr_bridge: ") for line in lines)


def test_catalog_holds_every_query_with_duckdb_statement():
    from mrrlake.queries import duckdb_statement_names
    assert set(duckdb_statement_names()) <= set(all_queries())
