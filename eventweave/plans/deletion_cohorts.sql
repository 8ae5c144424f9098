-- Users by the Monday of their creation week, with deletions within 7 and 30 days and ever.
WITH r AS (SELECT * FROM event_records WHERE id IS NOT NULL AND received_at IS NOT NULL),
c AS (SELECT id, min(received_at) AS created_at FROM r WHERE event_type = 'User Created' GROUP BY id),
d AS (SELECT c.id, min(r.received_at) AS deleted_at FROM c JOIN r ON r.id = c.id
      WHERE r.event_type = 'User Deleted' AND r.received_at >= c.created_at GROUP BY c.id),
l AS (SELECT c.created_at, d.deleted_at FROM c LEFT JOIN d USING (id))
SELECT CAST(date_trunc('week', created_at) AS DATE) AS cohort_week, count(*) AS users,
       count(*) FILTER (WHERE deleted_at - created_at <= INTERVAL 7 DAY) AS deleted_7d,
       count(*) FILTER (WHERE deleted_at - created_at <= INTERVAL 30 DAY) AS deleted_30d,
       count(deleted_at) AS deleted_ever
FROM l GROUP BY 1
