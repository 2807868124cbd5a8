-- Live raw rows per status text.
select status, cast(count(*) as bigint) as cnt from raw_subscriptions group by status order by cnt desc
