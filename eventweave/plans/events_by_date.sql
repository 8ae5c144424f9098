-- Base activity tuples per day.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records)
SELECT received_at, count(*) AS total_events_by_date FROM base GROUP BY received_at
