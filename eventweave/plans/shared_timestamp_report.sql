-- received_at values carried by at least two distinct users.
SELECT received_at, count(*) AS rows, count(DISTINCT id) AS users
FROM event_records WHERE received_at IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
