-- Files under each spec's source folder with the number of records each body yields.
WITH s AS (SELECT spec_name, load_prefix FROM table_specs WHERE load_prefix IS NOT NULL),
f AS (SELECT s.spec_name, r.file_path, r.arrived_at, r.body FROM s JOIN raw_files r
      ON starts_with(r.file_path, s.load_prefix || '/') AND ends_with(r.file_path, '.json')),
p AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM f),
a AS (SELECT *, CASE WHEN kind = 'ARRAY' THEN TRY_CAST(body AS JSON[]) END AS els FROM p)
SELECT spec_name, file_path, arrived_at,
       CASE WHEN kind = 'OBJECT' THEN CAST(1 AS BIGINT)
            WHEN kind = 'ARRAY' AND coalesce(list_bool_and(list_transform(els, lambda e: json_type(e) = 'OBJECT')), true)
            THEN CAST(len(els) AS BIGINT) END AS records
FROM a
