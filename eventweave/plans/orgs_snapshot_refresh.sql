-- Organization records of all organization files, or the current snapshot when there is none.
WITH ofiles AS (
  SELECT file_path, arrived_at, body FROM raw_files
  WHERE starts_with(file_path, 'orgs/') AND ends_with(file_path, '.json')),
oparsed AS (SELECT file_path, arrived_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM ofiles),
oarrays AS (SELECT file_path, TRY_CAST(body AS JSON[]) AS els FROM oparsed WHERE kind = 'ARRAY'),
ogood_arrays AS (SELECT * FROM oarrays WHERE coalesce(list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT')), true)),
orecords AS (
  SELECT file_path, 0 AS record_index, CAST(body AS JSON) AS rec FROM oparsed WHERE kind = 'OBJECT'
  UNION ALL
  SELECT file_path, CAST(i - 1 AS INTEGER), els[i] FROM ogood_arrays, generate_series(1, len(els)) AS g(i)),
otexts AS (SELECT nullif(json_extract_string(rec, '$."organization_key"'), '') AS organization_key, nullif(json_extract_string(rec, '$."organization_name"'), '') AS organization_name, nullif(json_extract_string(rec, '$."created_at"'), '') AS created_at FROM orecords),
typed AS (SELECT organization_key, organization_name, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at, created_at AS created_text FROM otexts),
snapshot AS (
  SELECT CASE WHEN length(organization_key) > 300 THEN rtrim(organization_key, ' ') ELSE organization_key END AS organization_key,
         CASE WHEN length(organization_name) > 100 THEN rtrim(organization_name, ' ') ELSE organization_name END AS organization_name,
         created_at
  FROM typed
  WHERE (created_text IS NULL OR created_at IS NOT NULL)
    AND NOT coalesce(length(rtrim(organization_key, ' ')) > 300, false)
    AND NOT coalesce(length(rtrim(organization_name, ' ')) > 100, false))
SELECT * FROM snapshot
UNION ALL
SELECT organization_key, organization_name, created_at FROM organizations
WHERE NOT EXISTS (SELECT 1 FROM raw_files WHERE starts_with(file_path, 'orgs/') AND ends_with(file_path, '.json'))
