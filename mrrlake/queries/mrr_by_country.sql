-- Active customers and MRR per owner country.
select c.country, cast(count(distinct s.user_id) as bigint) as active_customers,
       cast(coalesce(sum(s.mrr_amount), 0) as decimal(38,2)) as active_mrr
from (select subscription_id, coalesce(user_id, 'unknown') as user_id, plan_name, status,
           cast(trim(mrr_amount, ' ') as decimal(10,2)) as mrr_amount,
           cast(created_at as timestamp) as created_at
    from (select distinct * from raw_subscriptions where subscription_id is not null) r) s left join (select distinct user_id, upper(trim(country, ' ')) as country from raw_users where user_id is not null) c on s.user_id = c.user_id
where s.status = 'active' group by c.country
