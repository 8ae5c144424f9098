-- History rows in the closed window of 2025-03-03.
SELECT * FROM event_records
WHERE received_at >= TIMESTAMP '2025-03-03 00:00:00' AND received_at <= TIMESTAMP '2025-03-04 00:00:00'
