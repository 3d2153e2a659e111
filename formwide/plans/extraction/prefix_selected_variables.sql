-- uses: dictionary_entries
SELECT input_id, row_number() OVER (ORDER BY ordinal)::INT AS ordinal, qualified_name, column_name,
       nominal, date_var, has_detail, n_prefixes
FROM (
    SELECT *, (SELECT count(DISTINCT varname) FROM std_vars
               WHERE lower(d.name) LIKE lower(varname) || '%')::INT AS n_prefixes
    FROM dictionary_entries d
    WHERE form_type_id = 3
)
WHERE n_prefixes > 0
