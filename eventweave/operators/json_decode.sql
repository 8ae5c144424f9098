-- Each message body decoded: object flag and the eight fields as text ('' kept).
WITH m AS (SELECT message_id, published_at, value, CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT' AS obj
      FROM event_messages),
dm AS (SELECT message_id, published_at, coalesce(obj, false) AS is_object, CASE WHEN obj THEN json_extract_string(value, '$."id"') END AS id, CASE WHEN obj THEN json_extract_string(value, '$."event_type"') END AS event_type, CASE WHEN obj THEN json_extract_string(value, '$."username"') END AS username, CASE WHEN obj THEN json_extract_string(value, '$."user_email"') END AS user_email, CASE WHEN obj THEN json_extract_string(value, '$."user_type"') END AS user_type, CASE WHEN obj THEN json_extract_string(value, '$."organization_name"') END AS organization_name, CASE WHEN obj THEN json_extract_string(value, '$."plan_name"') END AS plan_name, CASE WHEN obj THEN json_extract_string(value, '$."received_at"') END AS received_at, coalesce(CASE WHEN obj THEN json_exists(value, '$."id"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."event_type"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."username"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."user_email"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."user_type"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."organization_name"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."plan_name"') END, false) AND coalesce(CASE WHEN obj THEN json_exists(value, '$."received_at"') END, false) AS all_keys FROM m)
SELECT message_id, is_object, id, event_type, username, user_email, user_type, organization_name, plan_name, received_at FROM dm
