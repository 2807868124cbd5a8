-- Rows and distinct ids of the live raw table.
select cast(count(*) as bigint) as total_rows, cast(count(distinct subscription_id) as bigint) as distinct_subs
from raw_subscriptions
