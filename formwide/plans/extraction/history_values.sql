SELECT id AS response_id, form_id, var_name, val,
       row_number() OVER (PARTITION BY form_id, lower(var_name) ORDER BY id) AS value_no
FROM (SELECT DISTINCT * FROM form_responses)
WHERE var_name IS NOT NULL AND val IS NOT NULL AND form_id IN (SELECT id FROM forms WHERE form_type_id = 11)
