-- Each user's latest state: newest received_at, then deletion > update > creation > other, then smallest values.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS events,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
           CASE event_type WHEN 'User Deleted' THEN 0 WHEN 'User Updated' THEN 1 WHEN 'User Created' THEN 2 ELSE 3 END,
           username ASC NULLS LAST, user_email ASC NULLS LAST, user_type ASC NULLS LAST,
           organization_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS rn
  FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL)
SELECT id, username, user_email, user_type, organization_name, plan_name, received_at AS last_event_at, events,
       coalesce(event_type = 'User Deleted', false) AS is_deleted
FROM r WHERE rn = 1
