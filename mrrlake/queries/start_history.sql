-- First run: each distinct live subscription opens a version at the run time.
select subscription_id, user_id, plan_name, mrr_amount, status, created_at,
       timestamp '2025-04-06 02:00:00' as valid_from, cast(null as timestamp) as valid_to
from (select distinct * from (
    select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from raw_subscriptions
) x where subscription_id is not null) e
