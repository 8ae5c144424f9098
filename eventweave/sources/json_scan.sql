-- Every record of every event JSON file, the eight fields as text.
WITH files AS (
  SELECT file_path, arrived_at, body FROM raw_files
  WHERE starts_with(file_path, 'events/') AND ends_with(file_path, '.json')),
parsed AS (SELECT file_path, arrived_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM files),
arrays AS (SELECT file_path, TRY_CAST(body AS JSON[]) AS els FROM parsed WHERE kind = 'ARRAY'),
good_arrays AS (SELECT * FROM arrays WHERE coalesce(list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT')), true)),
records AS (
  SELECT file_path, 0 AS record_index, CAST(body AS JSON) AS rec FROM parsed WHERE kind = 'OBJECT'
  UNION ALL
  SELECT file_path, CAST(i - 1 AS INTEGER), els[i] FROM good_arrays, generate_series(1, len(els)) AS g(i))
SELECT file_path, CAST(record_index AS INTEGER) AS record_index, json_extract_string(rec, '$."id"') AS id, json_extract_string(rec, '$."event_type"') AS event_type, json_extract_string(rec, '$."username"') AS username, json_extract_string(rec, '$."user_email"') AS user_email, json_extract_string(rec, '$."user_type"') AS user_type, json_extract_string(rec, '$."organization_name"') AS organization_name, json_extract_string(rec, '$."plan_name"') AS plan_name, json_extract_string(rec, '$."received_at"') AS received_at FROM records
