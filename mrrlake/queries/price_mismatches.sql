-- Each version's price and each price's exchange rate looked up one by one.
with prices as (select distinct * from subscription_prices),
rates as (select distinct * from exchange_rates),
priced as (
    select p.*, r.usd_per_unit, case billing_interval when 'month' then 1 when 'quarter' then 3 when 'year' then 12 end as months
    from prices p left join rates r on r.currency = lower(p.currency) and r.published_at <= p.starts_at
    qualify row_number() over (partition by p.subscription_id, p.starts_at order by r.published_at desc nulls last) = 1),
billed as (
    -- rounded half away from zero in whole numbers: price * rate has eight decimals
    select subscription_id, starts_at, cast(
        (2 * cast(cast(price * usd_per_unit as decimal(38,8)) * 100000000 as hugeint) + months * 1000000) // (2 * months * 1000000) as decimal(38,0))
        / 100 as mrr_usd
    from priced),
versions as (select * from subscription_history where status = 'active' and mrr_amount is not null),
found as (
    select v.subscription_id, v.valid_from, v.mrr_amount as recorded_mrr, cast(b.mrr_usd as decimal(38,2)) as billed_mrr,
           b.starts_at as price_starts_at
    from versions v left join billed b on b.subscription_id = v.subscription_id and b.starts_at <= v.valid_from
    qualify row_number() over (partition by v.subscription_id, v.valid_from order by b.starts_at desc nulls last) = 1)
select * from found where billed_mrr is null or abs(billed_mrr - recorded_mrr) * 100 > recorded_mrr
