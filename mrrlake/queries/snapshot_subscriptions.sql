-- One snapshot run of the live table on top of the stored history.
with e as (select distinct * from (
    select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from raw_subscriptions
) x where subscription_id is not null),
o as (select * from subscription_history where valid_to is null),
changed as (
    select e.* from e join o on e.subscription_id = o.subscription_id
    where o.plan_name is distinct from e.plan_name or o.status is distinct from e.status
       or o.mrr_amount is distinct from e.mrr_amount),
fresh as (select e.* from e where e.subscription_id not in (select subscription_id from o))
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from, valid_to
from subscription_history where valid_to is not null
union all
select o.subscription_id, o.user_id, o.plan_name, o.mrr_amount, o.status, o.created_at, o.valid_from,
       case when c.subscription_id is not null then timestamp '2025-04-06 02:00:00' end
from o left join changed c on o.subscription_id = c.subscription_id
union all
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, timestamp '2025-04-06 02:00:00', null from changed
union all
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, timestamp '2025-04-06 02:00:00', null from fresh
