-- Users with more than one distinct username, user type or plan.
SELECT id, count(DISTINCT username) AS usernames, count(DISTINCT user_type) AS user_types,
       count(DISTINCT plan_name) AS plans
FROM event_records WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT username) > 1 OR count(DISTINCT user_type) > 1 OR count(DISTINCT plan_name) > 1
