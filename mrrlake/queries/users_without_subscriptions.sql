-- Distinct user rows whose id owns no live row.
select distinct user_id, upper(trim(country, ' ')) as country, cast(signup_date as timestamp) as signup_date
from raw_users u
where user_id is not null
  and not exists (select 1 from raw_subscriptions s where s.user_id = u.user_id)
