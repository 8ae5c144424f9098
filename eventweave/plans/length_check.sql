-- Values longer than the declared length (id 300, other text 100) after trailing spaces are cut.
WITH v AS (
  SELECT 'id' AS column_name, id AS value, 300 AS lim, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'event_type', event_type, 100, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'username', username, 100, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'user_email', user_email, 100, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'user_type', user_type, 100, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'organization_name', organization_name, 100, id, received_at, source_file FROM event_records
  UNION ALL SELECT 'plan_name', plan_name, 100, id, received_at, source_file FROM event_records)
SELECT column_name, id, received_at, source_file, CAST(length(rtrim(value, ' ')) AS INTEGER) AS char_length
FROM v WHERE length(rtrim(value, ' ')) > lim
