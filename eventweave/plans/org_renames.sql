-- Organization keys under more than one name across snapshot files, with the first and latest name.
WITH n AS (SELECT * FROM organizations WHERE organization_key IS NOT NULL AND organization_name IS NOT NULL),
f AS (SELECT organization_key, source_file, min(organization_name) AS file_name FROM n GROUP BY 1, 2),
r AS (SELECT organization_key,
             first_value(file_name) OVER (PARTITION BY organization_key ORDER BY source_file) AS first_name,
             first_value(file_name) OVER (PARTITION BY organization_key ORDER BY source_file DESC) AS latest_name
      FROM f),
c AS (SELECT organization_key, count(DISTINCT organization_name) AS names FROM n GROUP BY 1)
SELECT DISTINCT c.organization_key, c.names, r.first_name, r.latest_name
FROM c JOIN r USING (organization_key) WHERE c.names > 1
