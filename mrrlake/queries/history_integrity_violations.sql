-- Per key: missing or several open versions, empty intervals, gaps or overlaps, repeated starts.
with l as (
    select *, lead(valid_from) over (partition by subscription_id order by valid_from) as nxt
    from subscription_history
), k as (
    select subscription_id, count(*) as versions,
           count(*) filter (where valid_to is null) as open_versions,
           bool_or(coalesce(valid_to <= valid_from, false)) as empty_iv,
           bool_or(case when nxt is null then false when valid_to is null then true else valid_to <> nxt end) as gap,
           bool_or(coalesce(nxt = valid_from, false)) as rep
    from l group by subscription_id
)
select subscription_id, 'no_open_version' as problem, versions from k where open_versions = 0
union all select subscription_id, 'several_open_versions', versions from k where open_versions > 1
union all select subscription_id, 'empty_interval', versions from k where empty_iv
union all select subscription_id, 'gap_or_overlap', versions from k where gap
union all select subscription_id, 'repeated_start', versions from k where rep
