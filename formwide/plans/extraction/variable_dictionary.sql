-- uses: dictionary_entries
SELECT input_id, form_type_id, elem_id, ordinal, name, qualified_name, column_name, label,
       nominal, date_var, has_detail
FROM dictionary_entries
