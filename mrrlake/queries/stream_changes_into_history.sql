-- Stored history with the accepted changes applied in event-time order.
with acc as (select distinct change_id, subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount, cast(created_at as timestamp) as created_at,
           changed_at, received_at
    from subscription_changes
    where (mrr_amount is null or (regexp_full_match(trim(mrr_amount, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                  and try_cast(trim(mrr_amount, ' ') as decimal(10,2)) is not null))
      and (created_at is null or (regexp_full_match(created_at,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
           and try_cast(created_at as timestamp) is not null))),
last_at_instant as (
    select * from (select *, row_number() over (partition by subscription_id, changed_at order by change_id desc) as r
                   from acc) x where r = 1
), open_stored as (
    select *, row_number() over (partition by subscription_id order by valid_from desc) as back
    from subscription_history where valid_to is null
), seq as (
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from as t
    from open_stored where back = 1
    union all
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, changed_at from last_at_instant
), starts as (
    select * from seq
    window w as (partition by subscription_id order by t)
    qualify row_number() over w = 1 or lag(plan_name) over w is distinct from plan_name
         or lag(status) over w is distinct from status or lag(mrr_amount) over w is distinct from mrr_amount
), new_history as (
    -- the latest open version and the changes; all other stored versions stay as they are
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, t as valid_from,
           lead(t) over (partition by subscription_id order by t) as valid_to
    from starts
    union all
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from, valid_to
    from subscription_history where valid_to is not null
    union all
    select subscription_id, user_id, plan_name, mrr_amount, status, created_at, valid_from, valid_to
    from open_stored where back > 1
)
select * from new_history
