-- Open versions per status.
select status, cast(count(*) as bigint) as cnt from subscription_history where valid_to is null group by status
