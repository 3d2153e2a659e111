-- uses: answer_cells
WITH frozen AS (
    SELECT * FROM counted_responses WHERE saved_at IS NULL OR saved_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY form_id, input_id ORDER BY response_id DESC) = 1
)
SELECT c.form_id, c.input_id, if(f.form_id IS NULL, 'added', 'changed') AS change,
       f.value AS old_value, f.detail AS old_detail, c.value AS new_value, c.detail AS new_detail,
       c.form_id IN (SELECT form_id FROM frozen) AS form_was_frozen
FROM answer_cells c LEFT JOIN frozen f USING (form_id, input_id)
WHERE c.value IS DISTINCT FROM f.value OR c.detail IS DISTINCT FROM f.detail
