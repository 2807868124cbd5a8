-- Movements per owner country, month and type; one match per distinct raw user row.
select c.country, cast(date_trunc('month', f.movement_date) as date) as month, f.mrr_movement_type,
       cast(count(*) as bigint) as movements
from (select md5(subscription_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) as movement_id,
           subscription_id, user_id, plan_name, mrr_amount as current_mrr, previous_mrr, status,
           valid_from as movement_date,
           case when previous_mrr is null then 'New'
                when status = 'cancelled' then 'Churn'
                when mrr_amount > previous_mrr then 'Expansion'
                when mrr_amount < previous_mrr then 'Contraction'
                else 'Unchanged' end as mrr_movement_type
    from (select *, lag(mrr_amount) over (partition by subscription_id order by valid_from) as previous_mrr
          from subscription_history) v) f left join (select user_id, upper(trim(country, ' ')) as country
           from (select distinct * from raw_users where user_id is not null) u) c on f.user_id = c.user_id
group by 1, 2, 3
