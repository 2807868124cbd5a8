-- Active versions right after a cancelled one.
select subscription_id, valid_from as reactivated_at, previous_mrr, mrr_amount as current_mrr,
       case when previous_mrr is null then 'New' when mrr_amount > previous_mrr then 'Expansion'
            when mrr_amount < previous_mrr then 'Contraction' else 'Unchanged' end as mrr_movement_type
from (select *, lag(mrr_amount) over w as previous_mrr, lag(status) over w as previous_status
    from subscription_history window w as (partition by subscription_id order by valid_from)) v where status = 'active' and previous_status = 'cancelled'
