-- Distinct change messages received more than an hour after the change.
select distinct change_id, subscription_id, changed_at, received_at,
       cast(floor(epoch(received_at - changed_at)) as bigint) as delay_seconds
from subscription_changes where epoch(received_at - changed_at) > 3600
