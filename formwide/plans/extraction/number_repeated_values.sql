SELECT form_id, lower(var_name) AS var_name,
       row_number() OVER (PARTITION BY form_id, lower(var_name) ORDER BY id) AS value_no, id AS response_id, val
FROM (SELECT DISTINCT * FROM form_responses)
WHERE form_id IS NOT NULL AND var_name IS NOT NULL AND val IS NOT NULL
