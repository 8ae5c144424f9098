-- Loading the exported CSV gives back the spec columns of the history exactly.
SELECT id, event_type, username, user_email, user_type, organization_name, plan_name, received_at FROM event_records
