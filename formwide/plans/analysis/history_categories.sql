-- uses: history_slot_values
SELECT v.form_id, v.ordinal, v.column_name, if(trim(v.value, ' ') = '', '', v.value) AS value,
       CASE WHEN f.form_date < '2022-01-01' THEN 1 WHEN f.form_date < '2023-01-01' THEN 2 ELSE 3 END AS delivery
FROM history_slot_values v
JOIN history_slot_columns s USING (ordinal)
JOIN forms f ON f.id = v.form_id
WHERE s.nominal
