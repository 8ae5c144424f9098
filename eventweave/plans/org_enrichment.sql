-- Every event row with the smallest key of the organization whose normalized name matches.
WITH o AS (
  SELECT translate(lower(regexp_replace(organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛι', 'μsσβθφπκρεṡι') AS name,
         min(organization_key) AS organization_key
  FROM organizations WHERE organization_name IS NOT NULL GROUP BY 1)
SELECT e.*, o.organization_key
FROM event_records e LEFT JOIN o
  ON translate(lower(regexp_replace(e.organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛι', 'μsσβθφπκρεṡι') = o.name
