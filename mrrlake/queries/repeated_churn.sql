-- Churn movements of keys already cancelled in the version before.
select movement_id, f.subscription_id, movement_date, f.previous_mrr, current_mrr
from (select md5(subscription_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) as movement_id,
           subscription_id, user_id, plan_name, mrr_amount as current_mrr, previous_mrr, status,
           valid_from as movement_date,
           case when previous_mrr is null then 'New'
                when status = 'cancelled' then 'Churn'
                when mrr_amount > previous_mrr then 'Expansion'
                when mrr_amount < previous_mrr then 'Contraction'
                else 'Unchanged' end as mrr_movement_type
    from (select *, lag(mrr_amount) over (partition by subscription_id order by valid_from) as previous_mrr
          from subscription_history) v) f join (select *, lag(mrr_amount) over w as previous_mrr, lag(status) over w as previous_status
    from subscription_history window w as (partition by subscription_id order by valid_from)) v on f.subscription_id = v.subscription_id and f.movement_date = v.valid_from
where f.mrr_movement_type = 'Churn' and v.previous_status = 'cancelled'
