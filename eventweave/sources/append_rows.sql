-- Two appends of the history's spec columns: every row twice.
SELECT id, event_type, username, user_email, user_type, organization_name, plan_name, received_at FROM event_records UNION ALL SELECT id, event_type, username, user_email, user_type, organization_name, plan_name, received_at FROM event_records
