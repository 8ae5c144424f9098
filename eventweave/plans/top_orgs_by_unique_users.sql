-- Per day, the five organizations with the most distinct users, ties by name.
WITH u AS (SELECT CAST(received_at AS DATE) AS day, organization_name, count(DISTINCT id) AS users
           FROM event_records WHERE received_at IS NOT NULL AND id IS NOT NULL AND organization_name IS NOT NULL
           GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY users DESC, organization_name) AS rank FROM u)
SELECT day, CAST(rank AS INTEGER) AS rank, organization_name, users FROM k WHERE rank <= 5
