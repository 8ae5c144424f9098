-- Per organization at creation: deleted users, mean, max and lower-median lifetime in hours.
WITH r AS (SELECT * FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL),
c AS (SELECT id, received_at AS created_at, organization_name FROM (
        SELECT id, received_at, organization_name,
               row_number() OVER (PARTITION BY id ORDER BY received_at, organization_name ASC NULLS LAST) AS rn
        FROM r WHERE event_type = 'User Created') WHERE rn = 1),
d AS (SELECT c.id, min(r.received_at) AS deleted_at FROM c JOIN r ON r.id = c.id
      WHERE r.event_type = 'User Deleted' AND r.received_at >= c.created_at GROUP BY c.id),
h AS (SELECT c.organization_name, (epoch_us(d.deleted_at) - epoch_us(c.created_at)) / 3600000000.0 AS hours
      FROM c JOIN d USING (id)),
k AS (SELECT *, row_number() OVER (PARTITION BY organization_name ORDER BY hours) AS rk,
             count(*) OVER (PARTITION BY organization_name) AS n FROM h)
SELECT organization_name, count(*) AS users, avg(hours) AS mean_hours, max(hours) AS max_hours,
       max(hours) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours
FROM k GROUP BY organization_name
