-- Cohort retention at each 2024 month end, by month first recorded.
with k as (select subscription_id, cast(date_trunc('month', min(valid_from)) as date) as cohort_month
           from subscription_history group by subscription_id),
sizes as (select cohort_month, count(*) as cohort_size from k group by cohort_month),
grid as (select s.cohort_month, c.month, c.t, s.cohort_size from sizes s join (select t, cast(t - interval 1 month as date) as month
    from generate_series(timestamp '2024-02-01', timestamp '2025-01-01', interval 1 month) g(t)) c on c.month >= s.cohort_month),
held as (
    select h.subscription_id, c.t, h.status, h.mrr_amount
    from subscription_history h
    join generate_series(timestamp '2024-02-01', timestamp '2025-01-01', interval 1 month) c(t)
      on h.valid_from <= c.t and (h.valid_to is null or h.valid_to > c.t)
    qualify row_number() over (partition by h.subscription_id, c.t order by h.valid_from desc) = 1
),
act as (
    select k.cohort_month, cast(h.t - interval 1 month as date) as month, count(*) as n, sum(h.mrr_amount) as mrr
    from held h join k on h.subscription_id = k.subscription_id
    where h.status = 'active'
    group by all
)
select g.cohort_month, g.month, cast(g.cohort_size as bigint) as cohort_size,
       cast(coalesce(a.n, 0) as bigint) as active_subscriptions,
       cast(coalesce(a.mrr, 0) as decimal(38,2)) as active_mrr
from grid g left join act a on a.cohort_month = g.cohort_month and a.month = g.month
