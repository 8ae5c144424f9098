-- Groups of rows identical in all nine columns, with more than one member.
SELECT id, event_type, username, user_email, user_type, organization_name, plan_name, received_at, source_file,
       count(*) AS copies
FROM event_records GROUP BY ALL HAVING count(*) > 1
