-- First seen, first cancelled and whole days of tenure per key.
select subscription_id, min(valid_from) as first_seen,
       min(valid_from) filter (where status = 'cancelled') as cancelled_at,
       cast(floor(epoch(coalesce(min(valid_from) filter (where status = 'cancelled'),
                                 timestamp '2024-12-29 02:00:00') - min(valid_from)) / 86400) as integer) as tenure_days
from subscription_history group by subscription_id
