-- Cleaned users: one row per raw row.
select user_id, upper(trim(country, ' ')) as country, cast(signup_date as timestamp) as signup_date
    from raw_users
