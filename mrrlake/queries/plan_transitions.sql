-- Monthly plan-to-plan moves between consecutive versions, with the MRR change.
with v as (
    select valid_from, plan_name as to_plan, mrr_amount,
           lag(plan_name) over w as from_plan, lag(mrr_amount) over w as prev_mrr,
           lag(valid_from) over w as prev_from
    from subscription_history window w as (partition by subscription_id order by valid_from)
)
select cast(date_trunc('month', valid_from) as date) as month, from_plan, to_plan,
       cast(count(*) as bigint) as transitions,
       cast(coalesce(sum(mrr_amount - prev_mrr), 0) as decimal(38,2)) as mrr_change
from v where prev_from is not null and from_plan is distinct from to_plan
group by 1, 2, 3
