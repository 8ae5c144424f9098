-- Each base tuple with the size of its (day, organization) group.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records)
SELECT received_at, username, user_type, organization_name,
       count(*) OVER (PARTITION BY received_at, organization_name) AS total_events_by_date_by_org
FROM base
