-- Base tuples with that day's tuple count and distinct usernames; a NULL day gets NULLs.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records),
     d AS (SELECT received_at, count(*) AS n, count(DISTINCT username) AS u FROM base GROUP BY 1)
SELECT b.received_at, b.username, b.user_type, b.organization_name,
       d.n AS total_events_by_date, d.u AS total_events_by_date_unique_users
FROM base b LEFT JOIN d ON b.received_at = d.received_at
