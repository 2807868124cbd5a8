-- Keys with more than one version.
select cast(count(*) as bigint) as subs_with_history
from (select subscription_id from subscription_history where subscription_id is not null
      group by subscription_id having count(*) > 1) g
