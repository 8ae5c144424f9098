-- Users per organization of their latest state, the active ones and the active admins.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
           CASE event_type WHEN 'User Deleted' THEN 0 WHEN 'User Updated' THEN 1 WHEN 'User Created' THEN 2 ELSE 3 END,
           username ASC NULLS LAST, user_email ASC NULLS LAST, user_type ASC NULLS LAST,
           organization_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS rn
  FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL),
s AS (SELECT organization_name, user_type, coalesce(event_type = 'User Deleted', false) AS is_deleted FROM r WHERE rn = 1)
SELECT organization_name, count(*) AS users, count(*) FILTER (WHERE NOT is_deleted) AS active_users,
       count(*) FILTER (WHERE NOT is_deleted AND user_type = 'Admin') AS admins
FROM s GROUP BY organization_name
