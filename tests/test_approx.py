"""Approximate reports stay within their error bounds of exact DuckDB answers."""

import math

import pytest

from mrrlake.queries import approx
from tests.compare import duckdb_over

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_users_by_country(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = dict(duckdb_over(d).execute("""
        select c.country, count(distinct coalesce(s.user_id, 'unknown'))
        from raw_subscriptions s
        left join (select distinct user_id, upper(trim(country, ' ')) as country from raw_users
                   where user_id is not null) c on coalesce(s.user_id, 'unknown') = c.user_id
        where s.status = 'active' and s.subscription_id is not null group by 1""").fetchall())
    got = {r["country"]: r["approx_users"] for r in approx.approx_active_users_by_country(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


@pytest.mark.parametrize("folder", FOLDERS)
def test_mrr_percentiles_by_plan(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duckdb_over(d).execute("""
        select plan_name, list(m order by m) from (
            select distinct subscription_id, user_id, plan_name, status, mrr_amount, created_at,
                   cast(trim(mrr_amount, ' ') as decimal(10,2)) as m
            from raw_subscriptions) x
        where status = 'active' and m is not null and subscription_id is not null group by plan_name""").fetchall()
    values = dict(rows)
    got = {r["plan_name"]: r for r in approx.approx_mrr_percentiles_by_plan(spark, d).collect()}
    assert set(got) == set(values)
    for plan, vals in values.items():
        n = len(vals)
        assert got[plan]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[plan][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (plan, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_owners(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    shares = dict(duckdb_over(d).execute("""
        select user_id, count(*) / (select count(*) from subscription_extracts) from subscription_extracts
        group by user_id""").fetchall())
    got = {r["user_id"]: r["approx_share"] for r in approx.approx_heavy_owners(spark, d).collect()}
    for owner, share in shares.items():
        if share >= 0.01:
            assert owner in got and abs(got[owner] - share) <= 0.05 * share
        if share < 0.005:
            assert owner not in got


def test_sketched_users_by_country_on_large_groups(spark, data_root):
    from mrrlake.operators.sketches import sketched_active_users_by_country
    from mrrlake.queries import inputs as q

    d = f"{data_root}/sf0.1"
    exact = dict(duckdb_over(d).execute("""
        select c.country, count(distinct coalesce(s.user_id, 'unknown'))
        from raw_subscriptions s
        left join (select distinct user_id, upper(trim(country, ' ')) as country from raw_users
                   where user_id is not null) c on coalesce(s.user_id, 'unknown') = c.user_id
        where s.status = 'active' and s.subscription_id is not null group by 1""").fetchall())
    got = {r["country"]: r["approx_users"] for r in
           sketched_active_users_by_country(q.raw_subscriptions(spark, d), q.raw_users(spark, d)).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v >= 200:
            assert abs(got[k] - v) <= 0.05 * v, k
