-- The version in force between any two instants at which one starts or ends, joined where nothing tracked changes.
with edges as (
    select subscription_id, valid_from as t from subscription_history union
    select subscription_id, valid_to from subscription_history where valid_to is not null),
parts as (select *, lead(t) over (partition by subscription_id order by t) as until from edges),
held as (
    select p.t, p.until, h.* from parts p join subscription_history h
      on h.subscription_id = p.subscription_id and h.valid_from <= p.t and (h.valid_to is null or h.valid_to > p.t)
    qualify row_number() over (partition by p.subscription_id, p.t order by h.valid_from desc) = 1),
marked as (
    select *, lag(until) over w is distinct from t or lag(plan_name) over w is distinct from plan_name
           or lag(status) over w is distinct from status or lag(mrr_amount) over w is distinct from mrr_amount as opens
    from held window w as (partition by subscription_id order by t)),
numbered as (select *, count_if(opens) over (partition by subscription_id order by t) as stretch from marked)
select subscription_id, arg_min(user_id, t) as user_id, any_value(plan_name) as plan_name, any_value(mrr_amount) as mrr_amount,
       any_value(status) as status, first(created_at order by t) as created_at, min(t) as valid_from,
       last(until order by t) as valid_to
from numbered group by subscription_id, stretch
