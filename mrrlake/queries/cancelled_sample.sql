-- First twenty cancelled live rows by id.
select subscription_id, status, mrr_amount, plan_name from (select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from raw_subscriptions) s
where status = 'cancelled' order by subscription_id asc nulls last limit 20
