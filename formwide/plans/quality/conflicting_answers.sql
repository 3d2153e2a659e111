-- uses: counted_responses
SELECT form_id, input_id, count(*) AS n_responses, count(DISTINCT [val, resp_precision]) AS n_versions,
       min(response_id) AS first_id, max(response_id) AS last_id,
       first(val ORDER BY response_id) AS first_val, last(val ORDER BY response_id) AS last_val
FROM counted_responses
WHERE form_type_id <> 11
GROUP BY form_id, input_id
HAVING count(*) > 1
