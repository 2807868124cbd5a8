-- Each customer's MRR at every instant at which one of their versions starts or ends, summed anew.
with instants as (
  select user_id, valid_from as t from subscription_history union
  select user_id, valid_to from subscription_history where valid_to is not null),
ranked as (
  select *, lead(valid_from) over (partition by subscription_id order by valid_from) as next_from
  from subscription_history),
levels as (
  select i.user_id, i.t, coalesce(sum(r.mrr_amount) filter (r.status = 'active'), 0) as mrr
  from instants i left join ranked r on r.user_id = i.user_id and r.valid_from <= i.t
    and (r.valid_to is null or r.valid_to > i.t) and (r.next_from is null or r.next_from > i.t)
  where i.user_id <> 'unknown' group by all),
steps as (select *, lag(mrr, 1, 0) over (partition by user_id order by t) as before from levels)
select user_id, t as movement_date, before as previous_mrr, mrr as current_mrr,
       case when before = 0 then 'New' when mrr = 0 then 'Churn' when mrr > before then 'Expansion'
            else 'Contraction' end as mrr_movement_type
from steps where mrr <> before
