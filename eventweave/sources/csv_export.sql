-- The header line and one CSV record per history row (quoted only where needed).
SELECT 'id,event_type,username,user_email,user_type,organization_name,plan_name,received_at' AS line
UNION ALL
SELECT CASE WHEN id IS NULL THEN '' WHEN id = '' THEN '""' WHEN regexp_matches(id, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(id, '"', '""') || '"' ELSE id END || ',' || CASE WHEN event_type IS NULL THEN '' WHEN event_type = '' THEN '""' WHEN regexp_matches(event_type, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(event_type, '"', '""') || '"' ELSE event_type END || ',' || CASE WHEN username IS NULL THEN '' WHEN username = '' THEN '""' WHEN regexp_matches(username, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(username, '"', '""') || '"' ELSE username END || ',' || CASE WHEN user_email IS NULL THEN '' WHEN user_email = '' THEN '""' WHEN regexp_matches(user_email, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(user_email, '"', '""') || '"' ELSE user_email END || ',' || CASE WHEN user_type IS NULL THEN '' WHEN user_type = '' THEN '""' WHEN regexp_matches(user_type, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(user_type, '"', '""') || '"' ELSE user_type END || ',' || CASE WHEN organization_name IS NULL THEN '' WHEN organization_name = '' THEN '""' WHEN regexp_matches(organization_name, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(organization_name, '"', '""') || '"' ELSE organization_name END || ',' || CASE WHEN plan_name IS NULL THEN '' WHEN plan_name = '' THEN '""' WHEN regexp_matches(plan_name, '[,"' || chr(13) || chr(10) || ']|^ | $') THEN '"' || replace(plan_name, '"', '""') || '"' ELSE plan_name END || ',' || coalesce(strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'), '') AS line FROM event_records
