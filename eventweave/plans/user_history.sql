-- Periods of equal successive states of each user; at one time the event that decides the current state counts.
WITH r AS (
  SELECT *, coalesce(event_type = 'User Deleted', false) AS is_deleted,
         row_number() OVER (PARTITION BY id, received_at ORDER BY
           CASE event_type WHEN 'User Deleted' THEN 0 WHEN 'User Updated' THEN 1 WHEN 'User Created' THEN 2 ELSE 3 END,
           username ASC NULLS LAST, user_email ASC NULLS LAST, user_type ASC NULLS LAST,
           organization_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS rn
  FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL),
s AS (SELECT *, row(username, user_email, user_type, organization_name, plan_name, is_deleted) AS state FROM r WHERE rn = 1),
c AS (SELECT *, lag(received_at) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w AS starts
      FROM s WINDOW w AS (PARTITION BY id ORDER BY received_at))
SELECT id, username, user_email, user_type, organization_name, plan_name, is_deleted, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to
FROM c WHERE starts
