SELECT form_id, lower(var_name) AS var_name,
       coalesce(list(val ORDER BY id) FILTER (val IS NOT NULL), []) AS vals, count(*) AS n_responses
FROM (SELECT DISTINCT * FROM form_responses)
WHERE form_id IS NOT NULL AND var_name IS NOT NULL
GROUP BY 1, 2
