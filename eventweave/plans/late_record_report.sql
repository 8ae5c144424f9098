-- Rows per lag in days between the file's YYYY/MM/DD path day and the received day.
WITH f AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 2) || '-' ||
                  regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 3) || '-' ||
                  regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)', 4) AS DATE) AS file_day,
         CAST(received_at AS DATE) AS day
  FROM event_records)
SELECT CAST(file_day - day AS INTEGER) AS lag_days, count(*) AS rows
FROM f WHERE file_day IS NOT NULL AND day IS NOT NULL GROUP BY 1
