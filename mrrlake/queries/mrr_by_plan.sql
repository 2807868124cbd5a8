-- Active live subscriptions and MRR per plan.
select plan_name, cast(count(distinct subscription_id) as bigint) as active_subscriptions,
       cast(coalesce(sum(mrr_amount), 0) as decimal(38,2)) as active_mrr
from (select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from (select distinct * from raw_subscriptions where subscription_id is not null) r) s where status = 'active' group by plan_name
