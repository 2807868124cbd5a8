-- Pairs of open version and live row of one key with different non-NULL statuses.
select cast(count(*) as bigint) as mismatch_count
from subscription_history h join raw_subscriptions r on h.subscription_id = r.subscription_id
where h.valid_to is null and h.status <> r.status
