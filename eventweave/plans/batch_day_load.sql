-- Fact table over the history after upserting the fitting records of 2025-03-03.
WITH files AS (
  SELECT file_path, arrived_at, body FROM raw_files
  WHERE starts_with(file_path, 'events/') AND ends_with(file_path, '.json')),
parsed AS (SELECT file_path, arrived_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM files),
arrays AS (SELECT file_path, TRY_CAST(body AS JSON[]) AS els FROM parsed WHERE kind = 'ARRAY'),
good_arrays AS (SELECT * FROM arrays WHERE coalesce(list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT')), true)),
records AS (
  SELECT file_path, 0 AS record_index, CAST(body AS JSON) AS rec FROM parsed WHERE kind = 'OBJECT'
  UNION ALL
  SELECT file_path, CAST(i - 1 AS INTEGER), els[i] FROM good_arrays, generate_series(1, len(els)) AS g(i)),
texts AS (SELECT file_path, CAST(record_index AS INTEGER) AS record_index, nullif(json_extract_string(rec, '$."id"'), '') AS id, nullif(json_extract_string(rec, '$."event_type"'), '') AS event_type, nullif(json_extract_string(rec, '$."username"'), '') AS username, nullif(json_extract_string(rec, '$."user_email"'), '') AS user_email, nullif(json_extract_string(rec, '$."user_type"'), '') AS user_type, nullif(json_extract_string(rec, '$."organization_name"'), '') AS organization_name, nullif(json_extract_string(rec, '$."plan_name"'), '') AS plan_name, nullif(json_extract_string(rec, '$."received_at"'), '') AS received_at FROM records),
conformed AS (
  SELECT file_path, record_index, id, event_type, username, user_email, user_type, organization_name, plan_name, CASE WHEN regexp_full_match(received_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN try_cast(replace(received_at, 'T', ' ') AS TIMESTAMP) END AS received_at FROM texts
  WHERE received_at IS NULL OR CASE WHEN regexp_full_match(received_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN try_cast(replace(received_at, 'T', ' ') AS TIMESTAMP) END IS NOT NULL),
delta AS (SELECT CASE WHEN length(id) > 300 THEN rtrim(id, ' ') ELSE id END AS id, CASE WHEN length(event_type) > 100 THEN rtrim(event_type, ' ') ELSE event_type END AS event_type, CASE WHEN length(username) > 100 THEN rtrim(username, ' ') ELSE username END AS username, CASE WHEN length(user_email) > 100 THEN rtrim(user_email, ' ') ELSE user_email END AS user_email, CASE WHEN length(user_type) > 100 THEN rtrim(user_type, ' ') ELSE user_type END AS user_type, CASE WHEN length(organization_name) > 100 THEN rtrim(organization_name, ' ') ELSE organization_name END AS organization_name, CASE WHEN length(plan_name) > 100 THEN rtrim(plan_name, ' ') ELSE plan_name END AS plan_name, received_at, file_path AS source_file FROM conformed WHERE NOT (coalesce(length(rtrim(id, ' ')) > 300, false) OR coalesce(length(rtrim(event_type, ' ')) > 100, false) OR coalesce(length(rtrim(username, ' ')) > 100, false) OR coalesce(length(rtrim(user_email, ' ')) > 100, false) OR coalesce(length(rtrim(user_type, ' ')) > 100, false) OR coalesce(length(rtrim(organization_name, ' ')) > 100, false) OR coalesce(length(rtrim(plan_name, ' ')) > 100, false)) AND received_at >= TIMESTAMP '2025-03-03 00:00:00' AND received_at <= TIMESTAMP '2025-03-04 00:00:00'),
history AS (
  SELECT * FROM event_records
  WHERE received_at IS NULL OR received_at NOT IN (SELECT received_at FROM delta WHERE received_at IS NOT NULL)
  UNION ALL SELECT * FROM delta),
base AS (SELECT DISTINCT CAST(received_at AS DATE) AS received_at, username, user_type, organization_name
              FROM history),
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
