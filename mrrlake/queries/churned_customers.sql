-- Owners whose every live row is cancelled.
select user_id, cast(count(distinct subscription_id) as bigint) as subscriptions,
       max(cast(created_at as timestamp)) as last_created_at
from raw_subscriptions where user_id is not null and subscription_id is not null
group by user_id having bool_and(coalesce(status = 'cancelled', false))
