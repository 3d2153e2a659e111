-- uses: dictionary_entries
SELECT i.* REPLACE (coalesce(d.column_name, i.spss_var_name) AS spss_var_name),
       coalesce(d.column_name, i.spss_var_name) IS DISTINCT FROM i.spss_var_name AS changed
FROM form_part_elem_inputs i
LEFT JOIN dictionary_entries d ON d.input_id = i.id AND d.form_type_id = 1
