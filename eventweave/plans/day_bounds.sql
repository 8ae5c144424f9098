-- Each day's closed window [midnight, next midnight] and the rows inside it.
WITH d AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM event_records WHERE received_at IS NOT NULL)
SELECT day, CAST(day AS TIMESTAMP) AS window_start, CAST(day + 1 AS TIMESTAMP) AS window_end,
       (SELECT count(*) FROM event_records e
        WHERE e.received_at >= CAST(day AS TIMESTAMP) AND e.received_at <= CAST(day + 1 AS TIMESTAMP)) AS rows
FROM d
