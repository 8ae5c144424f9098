-- Event and organization files that are not valid JSON, or not an object or array of objects.
WITH f AS (SELECT file_path, arrived_at, body FROM raw_files
           WHERE (starts_with(file_path, 'events/') OR starts_with(file_path, 'orgs/')) AND ends_with(file_path, '.json')),
p AS (SELECT *, json_valid(body) AS valid, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM f),
a AS (SELECT *, CASE WHEN kind = 'ARRAY' THEN TRY_CAST(body AS JSON[]) END AS els FROM p)
SELECT file_path, arrived_at,
       CASE WHEN NOT valid THEN 'invalid_json' ELSE 'not_records' END AS reason
FROM a
WHERE NOT valid OR NOT (kind = 'OBJECT' OR (kind = 'ARRAY' AND coalesce(list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT')), true)))
