-- Keys whose latest open version's owner differs from the live owner.
with live as (
    select subscription_id, min(coalesce(user_id, 'unknown')) as live_user_id
    from raw_subscriptions where subscription_id is not null group by subscription_id),
held as (
    select subscription_id, user_id as history_user_id from subscription_history where valid_to is null
    qualify row_number() over (partition by subscription_id order by valid_from desc) = 1)
select subscription_id, history_user_id, live_user_id
from held join live using (subscription_id) where history_user_id is distinct from live_user_id
