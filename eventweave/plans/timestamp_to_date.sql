-- Each distinct received_at with its calendar day.
SELECT DISTINCT received_at, CAST(received_at AS DATE) AS day FROM event_records
