-- uses: counted_responses
WITH saves AS (
    SELECT *, row_number() OVER (PARTITION BY form_id, input_id ORDER BY response_id)
              - row_number() OVER (PARTITION BY form_id, input_id, val, resp_precision ORDER BY response_id) AS run
    FROM counted_responses
    WHERE form_type_id <> 11
), versions AS (
    SELECT form_id, input_id, val, resp_precision, min(response_id) AS first_id, count(*) AS n_saves,
           first(saved_at ORDER BY response_id) AS valid_from
    FROM saves
    GROUP BY form_id, input_id, val, resp_precision, run
)
SELECT form_id, input_id, (row_number() OVER by_id)::INT AS version_no, val, resp_precision, first_id, n_saves,
       valid_from, lead(valid_from) OVER by_id AS valid_to, lead(first_id) OVER by_id IS NULL AS is_current
FROM versions
WINDOW by_id AS (PARTITION BY form_id, input_id ORDER BY first_id)
