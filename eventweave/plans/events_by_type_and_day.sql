-- Event rows and distinct users per day and event type.
SELECT CAST(received_at AS DATE) AS day, event_type, count(*) AS events, count(DISTINCT id) AS users
FROM event_records GROUP BY 1, 2
