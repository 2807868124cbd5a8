-- Versions from all dated extracts: a key's first run and every run whose tracked values differ from the run before.
with s as (
    select distinct extracted_at, subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount, cast(created_at as timestamp) as created_at
    from subscription_extracts where subscription_id is not null
), l as (
    select *, row_number() over w as rn, lag(plan_name) over w as p_plan, lag(status) over w as p_status,
           lag(mrr_amount) over w as p_mrr
    from s window w as (partition by subscription_id order by extracted_at)
), starts as (
    select * from l where rn = 1 or p_plan is distinct from plan_name or p_status is distinct from status
                       or p_mrr is distinct from mrr_amount
)
select subscription_id, user_id, plan_name, mrr_amount, status, created_at, extracted_at as valid_from,
       lead(extracted_at) over (partition by subscription_id order by extracted_at) as valid_to
from starts
