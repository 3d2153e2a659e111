-- uses: subject_visits, answer_cells
SELECT v.patient_id, v.form_id, d.input_id, v.idsubj, d.ordinal, d.column_name, v.form_exists,
       c.form_id IS NOT NULL AS answered, coalesce(c.value, '') AS value, coalesce(c.detail, '') AS detail
FROM subject_visits v
JOIN dictionary_entries d USING (form_type_id)
LEFT JOIN answer_cells c ON c.form_id = v.form_id AND c.input_id = d.input_id
WHERE v.form_type_id = 1
