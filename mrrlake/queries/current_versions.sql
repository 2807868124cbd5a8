-- Open versions of the stored history.
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from
from subscription_history where valid_to is null
