-- Monthly net and gross revenue retention of owners paying at the start of each month of 2024.
with inst as (select t from generate_series(timestamp '2024-01-01', timestamp '2025-01-01', interval 1 month) g(t)),
owner_mrr as (
    select user_id, t, sum(mrr_amount) as mrr
    from (select h.*, i.t from subscription_history h
          join inst i on h.valid_from <= i.t and (h.valid_to is null or h.valid_to > i.t)
          qualify row_number() over (partition by h.subscription_id, i.t order by h.valid_from desc) = 1) held
    where status = 'active' and mrr_amount is not null
    group by user_id, t
),
pairs as (
    select a.user_id, a.t, a.mrr, coalesce(b.mrr, 0) as end_mrr
    from owner_mrr a left join owner_mrr b on a.user_id = b.user_id and b.t = a.t + interval 1 month
    where a.mrr > 0 and a.t < timestamp '2025-01-01'
)
select cast(t as date) as month, count(*) as starting_customers, count(*) filter (where end_mrr > 0) as retained_customers,
       cast(sum(mrr) as decimal(38,2)) as starting_mrr, cast(sum(end_mrr) as decimal(38,2)) as ending_mrr,
       cast(round(sum(end_mrr) / sum(mrr), 6) as double) as net_retention,
       cast(round(sum(least(end_mrr, mrr)) / sum(mrr), 6) as double) as gross_retention
from pairs group by t
