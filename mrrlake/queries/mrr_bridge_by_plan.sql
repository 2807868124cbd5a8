-- The paying version of each subscription at both ends of each month, compared side by side.
with months as (select unnest(generate_series(date '2024-01-01', date '2024-12-01', interval 1 month)) as m),
ends as (select m, m as t, 'o' as side from months union all select m, m + interval 1 month, 'c' from months),
held as (
  select e.m, e.side, h.subscription_id, h.plan_name, h.mrr_amount, h.status
  from ends e join subscription_history h on h.valid_from <= e.t and (h.valid_to is null or h.valid_to > e.t)
  qualify row_number() over (partition by e.m, e.side, h.subscription_id order by h.valid_from desc) = 1),
paid as (select * from held where status = 'active' and mrr_amount > 0),
pairs as (
  select coalesce(o.m, c.m) as m, o.plan_name as p, c.plan_name as q,
         coalesce(o.mrr_amount, 0) as o, coalesce(c.mrr_amount, 0) as c
  from (select * from paid where side = 'o') o
  full join (select * from paid where side = 'c') c on o.m = c.m and o.subscription_id = c.subscription_id),
sides as (
  select m, p as plan_name, o as opening, 0 as new, if(c > o and p is not distinct from q, c - o, 0) as up,
         if(c > 0 and c < o and p is not distinct from q, o - c, 0) as down, 0 as moved_in,
         if(c > 0 and p is distinct from q, o, 0) as moved_out, if(c = 0, o, 0) as churned, 0 as closing
  from pairs where o > 0
  union all
  select m, q, 0, if(o = 0, c, 0), 0, 0, if(o > 0 and p is distinct from q, c, 0), 0, 0, c from pairs where c > 0)
select cast(m as date) as month, plan_name, sum(opening) as opening_mrr, sum(new) as new_mrr, sum(up) as expansion_mrr,
       sum(down) as contraction_mrr, sum(moved_in) as moved_in_mrr, sum(moved_out) as moved_out_mrr,
       sum(churned) as churned_mrr, sum(closing) as closing_mrr
from sides group by all
