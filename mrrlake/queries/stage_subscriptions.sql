-- Typed live subscriptions: one row per raw row.
select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from raw_subscriptions
