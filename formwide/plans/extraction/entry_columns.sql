-- uses: dictionary_entries
SELECT form_type_id, input_id, ordinal, false AS is_detail, column_name, qualified_name AS label,
       CASE WHEN nominal THEN 'code' WHEN date_var THEN 'date' ELSE 'text' END AS kind
FROM dictionary_entries
UNION ALL
SELECT form_type_id, input_id, ordinal, true, column_name || '_pr', NULL, 'text'
FROM dictionary_entries
WHERE has_detail
