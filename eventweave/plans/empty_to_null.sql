-- The history with empty strings stored as NULL in the seven text columns.
SELECT nullif(id, '') AS id, nullif(event_type, '') AS event_type, nullif(username, '') AS username,
       nullif(user_email, '') AS user_email, nullif(user_type, '') AS user_type,
       nullif(organization_name, '') AS organization_name, nullif(plan_name, '') AS plan_name,
       received_at, source_file
FROM event_records
