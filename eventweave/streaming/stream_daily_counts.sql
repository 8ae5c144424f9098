-- Loaded messages and distinct ids per day of received_at.
WITH m AS (SELECT message_id, published_at, value, CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT' AS obj
      FROM event_messages),
dm AS (SELECT message_id, published_at, coalesce(obj, false) AS is_object, CASE WHEN obj THEN json_extract_string(value, '$."id"') END AS id, CASE WHEN obj THEN json_extract_string(value, '$."event_type"') END AS event_type, CASE WHEN obj THEN json_extract_string(value, '$."username"') END AS username, CASE WHEN obj THEN json_extract_string(value, '$."user_email"') END AS user_email, CASE WHEN obj THEN json_extract_string(value, '$."user_type"') END AS user_type, CASE WHEN obj THEN json_extract_string(value, '$."organization_name"') END AS organization_name, CASE WHEN obj THEN json_extract_string(value, '$."plan_name"') END AS plan_name, CASE WHEN obj THEN json_extract_string(value, '$."received_at"') END AS received_at, coalesce(CASE WHEN obj THEN json_exists(value, '$."id"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."event_type"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."username"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."user_email"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."user_type"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."organization_name"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."plan_name"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."received_at"') END, false) AS all_keys FROM m),
r AS (SELECT *, CASE WHEN NOT is_object THEN 'not_object' WHEN NOT all_keys THEN 'missing_key' WHEN received_at IS NOT NULL AND CASE WHEN regexp_full_match(received_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN try_cast(replace(received_at, 'T', ' ') AS TIMESTAMP) END IS NULL THEN 'bad_timestamp' WHEN coalesce(length(rtrim(id, ' ')) > 300, false) OR coalesce(length(rtrim(event_type, ' ')) > 100, false) OR coalesce(length(rtrim(username, ' ')) > 100, false) OR coalesce(length(rtrim(user_email, ' ')) > 100, false) OR coalesce(length(rtrim(user_type, ' ')) > 100, false) OR coalesce(length(rtrim(organization_name, ' ')) > 100, false) OR coalesce(length(rtrim(plan_name, ' ')) > 100, false) THEN 'too_long' END AS reason FROM dm),
loaded AS (SELECT message_id, CASE WHEN length(id) > 300 THEN rtrim(id, ' ') ELSE id END AS id, CASE WHEN length(event_type) > 100 THEN rtrim(event_type, ' ') ELSE event_type END AS event_type, CASE WHEN length(username) > 100 THEN rtrim(username, ' ') ELSE username END AS username, CASE WHEN length(user_email) > 100 THEN rtrim(user_email, ' ') ELSE user_email END AS user_email, CASE WHEN length(user_type) > 100 THEN rtrim(user_type, ' ') ELSE user_type END AS user_type, CASE WHEN length(organization_name) > 100 THEN rtrim(organization_name, ' ') ELSE organization_name END AS organization_name, CASE WHEN length(plan_name) > 100 THEN rtrim(plan_name, ' ') ELSE plan_name END AS plan_name, CASE WHEN regexp_full_match(received_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN try_cast(replace(received_at, 'T', ' ') AS TIMESTAMP) END AS received_at FROM r WHERE reason IS NULL)
SELECT CAST(received_at AS DATE) AS day, count(*) AS messages, count(DISTINCT id) AS users
FROM loaded WHERE received_at IS NOT NULL GROUP BY 1
