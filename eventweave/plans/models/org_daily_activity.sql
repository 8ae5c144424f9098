-- Per organization and day: fact rows and the largest per-organization count, with the snapshot key.
SELECT f.received_at, f.organization_name, o.organization_key,
       count(*) AS fact_rows, max(f.total_events_by_date_by_org) AS activity_tuples
FROM fact_events f
LEFT JOIN (SELECT organization_name, min(organization_key) AS organization_key
           FROM raw_orgs GROUP BY organization_name) o
  ON f.organization_name = o.organization_name
GROUP BY f.received_at, f.organization_name, o.organization_key
