-- Live subscriptions without an owner and their active MRR.
with o as (select distinct * from raw_subscriptions where user_id is null and subscription_id is not null)
select cast(count(distinct subscription_id) as bigint) as subscriptions,
       cast(count(distinct subscription_id) filter (where status = 'active') as bigint) as active_subscriptions,
       cast(coalesce(sum(cast(trim(mrr_amount, ' ') as decimal(10,2))) filter (where status = 'active'), 0)
            as decimal(38,2)) as active_mrr
from o
