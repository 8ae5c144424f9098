-- The daily activity fact table: one row per base tuple with its four measures, by day, NULL last.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records),
     d AS (SELECT received_at, count(*) AS n, count(DISTINCT username) AS u FROM base GROUP BY 1),
     o AS (SELECT received_at, organization_name, count(*) AS n FROM base GROUP BY 1, 2),
     t AS (SELECT received_at, user_type, count(*) AS n FROM base GROUP BY 1, 2)
SELECT b.received_at, b.organization_name, b.user_type,
       d.n AS total_events_by_date, d.u AS total_events_by_date_unique_users,
       o.n AS total_events_by_date_by_org, t.n AS total_events_by_date_by_usertype
FROM base b
LEFT JOIN d ON b.received_at = d.received_at
LEFT JOIN o ON b.received_at = o.received_at AND b.organization_name IS NOT DISTINCT FROM o.organization_name
LEFT JOIN t ON b.received_at = t.received_at AND b.user_type IS NOT DISTINCT FROM t.user_type
ORDER BY b.received_at NULLS LAST
