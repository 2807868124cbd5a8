-- The hundred users with the highest active MRR.
with t as (
    select user_id, cast(coalesce(sum(mrr_amount), 0) as decimal(38,2)) as active_mrr,
           cast(count(distinct subscription_id) as bigint) as active_subscriptions
    from (select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from (select distinct * from raw_subscriptions where subscription_id is not null) r) s
    where status = 'active' and user_id in (select user_id from raw_users where user_id is not null)
    group by user_id
)
select cast(row_number() over (order by active_mrr desc, user_id asc) as integer) as rank_no,
       user_id, active_mrr, active_subscriptions
from t order by active_mrr desc, user_id asc limit 100
