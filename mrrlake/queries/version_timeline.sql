-- Versions numbered per key with days in force.
select subscription_id, valid_from,
       cast(rank() over (partition by subscription_id order by valid_from) as integer) as version_no,
       status, mrr_amount, epoch(valid_to - valid_from) / 86400.0 as days_in_force, valid_to is null as is_open
from subscription_history
