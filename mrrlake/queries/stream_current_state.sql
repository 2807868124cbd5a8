-- Latest accepted change per subscription.
with acc as (select distinct change_id, subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount, cast(created_at as timestamp) as created_at,
           changed_at, received_at
    from subscription_changes
    where (mrr_amount is null or (regexp_full_match(trim(mrr_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                  and try_cast(trim(mrr_amount, ' ') as decimal(10,2)) is not null))
      and (created_at is null or (regexp_full_match(created_at,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
           and try_cast(created_at as timestamp) is not null)))
select subscription_id, user_id, plan_name, status, mrr_amount, created_at, changed_at as updated_at
from (select *, row_number() over (partition by subscription_id order by changed_at desc, change_id desc) as r
      from acc) x
where r = 1
