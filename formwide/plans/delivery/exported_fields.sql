-- uses: mode_records, answer_cells, history_slot_values
SELECT r.mode, r.form_type_id, r.patient_id, r.form_id, m.column_no, m.kind, t.exported AS field
FROM mode_records r
JOIN mode_columns m USING (mode, form_type_id)
LEFT JOIN answer_cells c ON c.form_id = r.form_id AND c.input_id = m.input_id
LEFT JOIN history_slot_values h ON h.form_id = r.form_id AND h.ordinal = if(r.mode = 'history', m.ordinal, NULL)
JOIN text_edits t ON t.text = coalesce(h.value, if(m.is_detail, c.detail, c.value), '')
WHERE r.patient_id IS NOT NULL
