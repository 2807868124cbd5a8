-- Monthly MRR bridge for 2024 from per-subscription MRR at each month boundary
-- (the version in force is the latest-starting one where a key's versions overlap).
with inst as (select t from generate_series(timestamp '2024-01-01', timestamp '2025-01-01', interval 1 month) g(t)),
keys as (select distinct subscription_id from subscription_history),
v as (
    select k.subscription_id, i.t, case when h.status = 'active' then coalesce(h.mrr_amount, 0) else 0 end as mrr
    from keys k cross join inst i
    left join subscription_history h on h.subscription_id = k.subscription_id
         and h.valid_from <= i.t and (h.valid_to is null or h.valid_to > i.t)
    qualify row_number() over (partition by k.subscription_id, i.t order by h.valid_from desc nulls last) = 1
),
p as (
    select a.subscription_id, cast(a.t as date) as month, a.mrr as o, b.mrr as c
    from v a join v b on a.subscription_id = b.subscription_id and b.t = a.t + interval 1 month
)
select month,
       cast(sum(o) as decimal(38,2)) as opening_mrr,
       cast(coalesce(sum(c) filter (where o = 0 and c > 0), 0) as decimal(38,2)) as new_mrr,
       cast(coalesce(sum(c - o) filter (where o > 0 and o < c), 0) as decimal(38,2)) as expansion_mrr,
       cast(coalesce(sum(o - c) filter (where c > 0 and c < o), 0) as decimal(38,2)) as contraction_mrr,
       cast(coalesce(sum(o) filter (where o > 0 and c = 0), 0) as decimal(38,2)) as churned_mrr,
       cast(sum(c) as decimal(38,2)) as closing_mrr
from p group by month
