-- uses: answer_cells
SELECT form_id, input_id, d.column_name, name, ordinal, value, trim(value, ' ') AS typed,
       CASE WHEN regexp_full_match(typed, '-?\d{1,15}([.,]\d{1,15})?')
            THEN replace(typed, ',', '.')::DECIMAL(30, 15) END AS number
FROM answer_cells JOIN dictionary_entries d USING (input_id)
WHERE NOT nominal AND NOT date_var
