-- Periods in which successive snapshot files give an organization the same name.
WITH f AS (SELECT organization_key, delivered_at, source_file, min(organization_name) AS organization_name
           FROM org_snapshots WHERE organization_name IS NOT NULL GROUP BY ALL),
s AS (SELECT *, lag(organization_name) OVER (PARTITION BY organization_key ORDER BY delivered_at, source_file) AS before FROM f)
SELECT organization_key, organization_name, delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to,
       source_file AS from_file, lead(source_file) OVER w AS to_file
FROM s WHERE before IS DISTINCT FROM organization_name
WINDOW w AS (PARTITION BY organization_key ORDER BY delivered_at, source_file)
