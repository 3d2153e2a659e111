-- uses: entry_columns, prefix_selected_variables, text_edits
-- The columns of each mode. Mode 'all' stands for every listed questionnaire with all its variables.
SELECT c.*, exported AS header_name,
       row_number() OVER (PARTITION BY mode, form_type_id ORDER BY ordinal, is_detail)::INT AS column_no
FROM (
    SELECT 'all' AS mode, * FROM entry_columns WHERE form_type_id IN (SELECT id FROM form_types)
    UNION ALL
    SELECT 'full', * FROM entry_columns WHERE form_type_id = 1
    UNION ALL
    SELECT 'subset', * FROM entry_columns WHERE input_id IN (SELECT input_id FROM prefix_selected_variables)
    UNION ALL
    SELECT 'history', 11, NULL, ordinal, false, column_name, column_name, if(nominal, 'code', 'date')
    FROM history_slot_columns
) c
JOIN text_edits ON text = column_name
