-- Versions in force at each month end of 2024, with the owner's country then.
with ends as (select cast(t - interval 1 month as date) as month, t
              from generate_series(timestamp '2024-02-01', timestamp '2025-01-01', interval 1 month) g(t)),
subs as (
    select e.month, h.* from ends e join subscription_history h on h.valid_from <= e.t and (h.valid_to is null or h.valid_to > e.t)
    qualify row_number() over (partition by e.month, h.subscription_id order by h.valid_from desc) = 1),
owners as (
    select e.month, u.* from ends e join user_history u on u.valid_from <= e.t and (u.valid_to is null or u.valid_to > e.t)
    qualify row_number() over (partition by e.month, u.user_id order by u.valid_from desc) = 1)
select s.month, grouping(s.plan_name) = 1 as all_plans, s.plan_name, grouping(o.country) = 1 as all_countries, o.country,
       count(*) as active_subscriptions, count(distinct nullif(s.user_id, 'unknown')) as customers,
       cast(coalesce(sum(s.mrr_amount), 0) as decimal(38,2)) as active_mrr
from subs s left join owners o on o.month = s.month and o.user_id = s.user_id
where s.status = 'active'
group by grouping sets ((s.month, s.plan_name, o.country), (s.month, s.plan_name), (s.month, o.country), (s.month))
