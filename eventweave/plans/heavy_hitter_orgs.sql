-- Organizations (NULL included) holding at least 5% of all rows, with their row counts.
SELECT organization_name, CAST(count(*) AS DOUBLE) AS approx_rows
FROM event_records GROUP BY organization_name
HAVING count(*) >= 0.05 * (SELECT count(*) FROM event_records)
