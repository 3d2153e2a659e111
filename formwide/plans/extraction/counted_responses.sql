-- uses: dictionary_entries
SELECT DISTINCT r.id AS response_id, r.form_id, d.input_id, d.form_type_id, d.column_name,
       r.val, r.resp_precision, r.saved_at,
       CASE WHEN d.nominal THEN d.label ELSE coalesce(r.val, '') END AS value,
       CASE WHEN d.has_detail THEN coalesce(r.resp_precision, '') ELSE '' END AS detail
FROM form_responses r
JOIN forms f ON f.id = r.form_id
JOIN dictionary_entries d ON d.input_id = r.form_part_elem_input_id AND d.form_type_id = f.form_type_id
