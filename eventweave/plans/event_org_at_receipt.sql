-- Every event row with the smallest key among the organizations that carried its name when it was received.
WITH f AS (SELECT organization_key, delivered_at, source_file, min(organization_name) AS organization_name
           FROM org_snapshots WHERE organization_name IS NOT NULL GROUP BY ALL),
s AS (SELECT *, lag(organization_name) OVER (PARTITION BY organization_key ORDER BY delivered_at, source_file) AS before FROM f),
p AS (SELECT organization_key, delivered_at AS valid_from,
             lead(delivered_at) OVER (PARTITION BY organization_key ORDER BY delivered_at, source_file) AS valid_to,
             translate(lower(regexp_replace(organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛ', 'μsσβθφπκρεṡ') AS name
      FROM s WHERE before IS DISTINCT FROM organization_name),
e AS (SELECT *, row_number() OVER () AS nr,
             translate(lower(regexp_replace(organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛ', 'μsσβθφπκρεṡ') AS name
      FROM event_records),
k AS (SELECT e.nr, min(p.organization_key) AS organization_key
      FROM e JOIN p ON e.name = p.name AND p.valid_from <= e.received_at AND (p.valid_to IS NULL OR e.received_at < p.valid_to)
      GROUP BY e.nr)
SELECT e.* EXCLUDE (nr, name), k.organization_key FROM e LEFT JOIN k USING (nr)
