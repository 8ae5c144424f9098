-- Distinct (day, username, user_type, organization_name) tuples of the history.
SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
FROM event_records
