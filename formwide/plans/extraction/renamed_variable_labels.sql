-- uses: dictionary_entries
SELECT input_id, stored_name, qualified_name,
       printf('VARIABLE LABELS %s ''%s''.', stored_name, qualified_name) AS statement
FROM dictionary_entries
WHERE form_type_id = 1 AND lower(stored_name) NOT LIKE lower(name) || '%'
