-- Distinct (organization, user type) pairs with NULLs shown as 'none'.
SELECT DISTINCT organization_name, user_type, coalesce(organization_name, 'none') AS organization_label,
       coalesce(user_type, 'none') AS user_type_label
FROM event_records
