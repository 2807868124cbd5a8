-- Each key as new, changed, same or missing (live table against open versions).
with e as (select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from (select distinct * from raw_subscriptions where subscription_id is not null) r),
o as (select * from subscription_history where valid_to is null)
-- A key with several rows or open versions has changed if any pair differs ('changed' sorts first).
select coalesce(o.subscription_id, e.subscription_id) as subscription_id,
       min(case when o.subscription_id is null then 'new'
            when e.subscription_id is null then 'missing'
            when o.plan_name is distinct from e.plan_name or o.status is distinct from e.status
                 or o.mrr_amount is distinct from e.mrr_amount then 'changed'
            else 'same' end) as change_case
from o full outer join e on o.subscription_id = e.subscription_id
group by all
