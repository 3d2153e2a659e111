-- uses: history_slot_columns, history_values
SELECT f.id AS form_id, s.ordinal, s.column_name, coalesce(v.val, '') AS value, v.response_id
FROM forms f
JOIN history_slot_columns s ON f.form_type_id = 11
LEFT JOIN history_values v ON v.form_id = f.id AND lower(v.var_name) = lower(s.group_name) AND v.value_no = s.slot
