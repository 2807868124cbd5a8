-- Versions in force at 2024-07-01 00:00.
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from
from subscription_history
where valid_from <= timestamp '2024-07-01 00:00:00'
  and (valid_to is null or valid_to > timestamp '2024-07-01 00:00:00')
