-- Extract runs after the stored history's latest valid_from, applied in order on top of it.
with s as (
    select * from (select distinct extracted_at, subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount, cast(created_at as timestamp) as created_at
    from subscription_extracts where subscription_id is not null) x
    where extracted_at > (select max(valid_from) from subscription_history)
), seq as (
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from as t, 0 as is_new
    from subscription_history where valid_to is null
    union all
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, extracted_at, 1 from s
), l as (
    select *, row_number() over w as rn, lag(plan_name) over w as p_plan, lag(status) over w as p_status,
           lag(mrr_amount) over w as p_mrr
    from seq window w as (partition by subscription_id order by t)
), starts as (
    select * from l where rn = 1 or p_plan is distinct from plan_name or p_status is distinct from status
                       or p_mrr is distinct from mrr_amount
)
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from, valid_to
from subscription_history where valid_to is not null
union all
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, t as valid_from,
       lead(t) over (partition by subscription_id order by t) as valid_to
from starts
