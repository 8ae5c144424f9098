-- History rows whose received_at equals a received_at of the new event files.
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
delta AS (SELECT id, event_type, username, user_email, user_type, organization_name, plan_name, received_at, file_path AS source_file FROM conformed)
SELECT * FROM event_records WHERE received_at IN (SELECT received_at FROM delta WHERE received_at IS NOT NULL)
