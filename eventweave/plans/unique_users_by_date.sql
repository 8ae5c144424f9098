-- Distinct non-NULL usernames per day.
SELECT CAST(received_at AS DATE) AS received_at, count(DISTINCT username) AS total_events_by_date_unique_users
FROM event_records GROUP BY 1
