-- Base tuples with their (day, organization) and (day, user type) counts, NULL matching NULL.
WITH base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM event_records),
     o AS (SELECT received_at, organization_name, count(*) AS n FROM base GROUP BY 1, 2),
     t AS (SELECT received_at, user_type, count(*) AS n FROM base GROUP BY 1, 2)
SELECT b.received_at, b.username, b.user_type, b.organization_name,
       o.n AS total_events_by_date_by_org, t.n AS total_events_by_date_by_usertype
FROM base b
LEFT JOIN o ON b.received_at = o.received_at AND b.organization_name IS NOT DISTINCT FROM o.organization_name
LEFT JOIN t ON b.received_at = t.received_at AND b.user_type IS NOT DISTINCT FROM t.user_type
