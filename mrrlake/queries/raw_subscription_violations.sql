-- Live raw rows per kind of problem; zero counts included.
with r as (select * from raw_subscriptions),
rep as (select subscription_id from r where subscription_id is not null group by subscription_id having count(*) > 1)
select 'null_subscription_id' as problem, cast(count(*) filter (where subscription_id is null) as bigint) as rows from r
union all select 'repeated_subscription_id', cast(count(*) as bigint) from r where subscription_id in (select subscription_id from rep)
union all select 'null_user_id', cast(count(*) filter (where user_id is null) as bigint) from r
union all select 'bad_mrr_amount', cast(count(*) filter (where mrr_amount is not null and (
        not regexp_full_match(trim(mrr_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        or try_cast(trim(mrr_amount, ' ') as decimal(10,2)) is null)) as bigint) from r
union all select 'bad_created_at', cast(count(*) filter (where created_at is not null and (
        not regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
        or try_cast(created_at as timestamp) is null)) as bigint) from r
union all select 'null_status', cast(count(*) filter (where status is null) as bigint) from r
