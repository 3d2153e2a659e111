-- uses: answer_cells
SELECT form_id, input_id, column_name, value,
       CASE WHEN typed = '' THEN 'blank' WHEN date_value IS NULL THEN 'invalid' ELSE 'valid' END AS status, date_value
FROM (
    SELECT *, trim(value, ' ') AS typed,
           CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '1583'
                THEN try_cast(typed AS DATE) END AS date_value
    FROM answer_cells
    WHERE input_id IN (SELECT input_id FROM dictionary_entries WHERE date_var AND NOT nominal)
)
