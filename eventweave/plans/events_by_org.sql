-- Base activity tuples per day and organization.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records)
SELECT received_at, organization_name, count(*) AS total_events_by_date_by_org FROM base GROUP BY 1, 2
