-- Users who joined and left each organization per day, by their states at the end of each day, and the users then.
WITH r AS (
  SELECT *, received_at::DATE AS day,
         row_number() OVER (PARTITION BY id, received_at::DATE ORDER BY received_at DESC,
           CASE event_type WHEN 'User Deleted' THEN 0 WHEN 'User Updated' THEN 1 WHEN 'User Created' THEN 2 ELSE 3 END,
           username ASC NULLS LAST, user_email ASC NULLS LAST, user_type ASC NULLS LAST,
           organization_name ASC NULLS LAST, plan_name ASC NULLS LAST) AS rn
  FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL),
s AS (SELECT id, day, organization_name AS org, event_type IS DISTINCT FROM 'User Deleted' AS live FROM r WHERE rn = 1),
p AS (SELECT *, lag(org) OVER w AS old_org, coalesce(lag(live) OVER w, false) AS was_live
      FROM s WINDOW w AS (PARTITION BY id ORDER BY day)),
m AS (SELECT * FROM p WHERE live <> was_live OR (live AND org IS DISTINCT FROM old_org)),
d AS (SELECT org AS organization_name, day, 1 AS joined, 0 AS gone FROM m WHERE live
      UNION ALL SELECT old_org, day, 0, 1 FROM m WHERE was_live),
g AS (SELECT organization_name, day, sum(joined) AS users_joined, sum(gone) AS users_left FROM d GROUP BY ALL)
SELECT organization_name, day, users_joined::BIGINT, users_left::BIGINT,
       sum(users_joined - users_left) OVER (PARTITION BY organization_name ORDER BY day)::BIGINT AS users
FROM g
