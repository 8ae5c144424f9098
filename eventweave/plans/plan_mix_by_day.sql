-- Distinct users and event rows per day and plan.
SELECT CAST(received_at AS DATE) AS day, plan_name, count(DISTINCT id) AS users, count(*) AS events
FROM event_records WHERE received_at IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2
