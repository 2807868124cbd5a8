-- Ids on several live rows, with row and distinct-row counts.
select subscription_id, cast(count(*) as bigint) as rows,
       cast((select count(*) from (select distinct * from raw_subscriptions r2
             where r2.subscription_id = r.subscription_id) x) as bigint) as distinct_rows
from raw_subscriptions r where subscription_id is not null
group by subscription_id having count(*) > 1
