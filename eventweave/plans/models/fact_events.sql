-- Daily activity fact table over the staged event history (Spark SQL).
WITH base AS (
  SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
  FROM raw_events),
d AS (SELECT received_at, count(*) AS n, count(DISTINCT username) AS u FROM base GROUP BY received_at),
o AS (SELECT received_at, organization_name, count(*) AS n FROM base GROUP BY received_at, organization_name),
t AS (SELECT received_at, user_type, count(*) AS n FROM base GROUP BY received_at, user_type)
SELECT b.received_at, b.organization_name, b.user_type,
       d.n AS total_events_by_date, d.u AS total_events_by_date_unique_users,
       o.n AS total_events_by_date_by_org, t.n AS total_events_by_date_by_usertype
FROM base b
LEFT JOIN d ON b.received_at = d.received_at
LEFT JOIN o ON b.received_at = o.received_at AND b.organization_name <=> o.organization_name
LEFT JOIN t ON b.received_at = t.received_at AND b.user_type <=> t.user_type
