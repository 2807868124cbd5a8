-- Raw user rows per kind of problem; zero counts included.
with r as (select * from raw_users),
rep as (select user_id from r where user_id is not null group by user_id having count(*) > 1)
select 'null_user_id' as problem, cast(count(*) filter (where user_id is null) as bigint) as rows from r
union all select 'repeated_user_id', cast(count(*) as bigint) from r where user_id in (select user_id from rep)
union all select 'null_country', cast(count(*) filter (where country is null) as bigint) from r
union all select 'unknown_country', cast(count(*) filter (where country is not null
        and not regexp_full_match(upper(trim(country, ' ')), '[A-Z]{2}')) as bigint) from r
union all select 'bad_signup_date', cast(count(*) filter (where signup_date is not null and (
        not regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
        or try_cast(signup_date as timestamp) is null)) as bigint) from r
