-- Connected components of ids linked by shared normalized e-mails: smallest id and size per id.
WITH RECURSIVE
p AS (SELECT DISTINCT id, nullif(lower(regexp_replace(user_email, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), '') AS email
      FROM event_records WHERE id IS NOT NULL),
e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM p a JOIN p b ON a.email = b.email),
reach(id, other) AS (
  SELECT DISTINCT id, id FROM event_records WHERE id IS NOT NULL
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON reach.other = e.src)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
