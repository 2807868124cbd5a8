-- Active versions and MRR per plan at each 2024 month end.
select c.month, h.plan_name, cast(count(*) as bigint) as active_subscriptions,
       cast(coalesce(sum(h.mrr_amount), 0) as decimal(38,2)) as active_mrr
from (select t, cast(t - interval 1 month as date) as month
    from generate_series(timestamp '2024-02-01', timestamp '2025-01-01', interval 1 month) g(t)) c join subscription_history h
  on h.valid_from <= c.t and (h.valid_to is null or h.valid_to > c.t)
where h.status = 'active'
group by c.month, h.plan_name
