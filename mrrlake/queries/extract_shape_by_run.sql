-- Per extract run: rows, distinct ids, active rows and ownerless rows.
select extracted_at, cast(count(*) as bigint) as total_rows, cast(count(distinct subscription_id) as bigint) as distinct_subs,
       cast(count(*) filter (where status = 'active') as bigint) as active_rows,
       cast(count(*) filter (where user_id is null) as bigint) as ownerless_rows
from subscription_extracts group by extracted_at
