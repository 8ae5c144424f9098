-- Normalized organization names used by events that no organization in the snapshot has.
WITH e AS (
  SELECT translate(lower(regexp_replace(organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛι', 'μsσβθφπκρεṡι') AS name_normalized, id
  FROM event_records),
o AS (
  SELECT DISTINCT translate(lower(regexp_replace(organization_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')), 'µſςϐϑϕϖϰϱϵẛι', 'μsσβθφπκρεṡι') AS name
  FROM organizations WHERE organization_name IS NOT NULL)
SELECT name_normalized, count(*) AS events, count(DISTINCT id) AS users
FROM e WHERE name_normalized IS NOT NULL AND name_normalized <> '' AND name_normalized NOT IN (SELECT name FROM o)
GROUP BY 1
