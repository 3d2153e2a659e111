-- uses: dictionary_entries
WITH variables AS (
    SELECT lower(name) AS variable, min(pos) AS pos FROM dictionary_entries WHERE form_type_id = 11 GROUP BY 1
), kept AS (
    SELECT * FROM idxs WHERE max_occ >= 1
    QUALIFY row_number() OVER (PARTITION BY lower(var_name), idx ORDER BY id) = 1
), slots AS (
    SELECT var_name, idx, max_occ, pos, unnest(range(1, max_occ + 1))::INT AS slot
    FROM kept JOIN variables ON variable = lower(var_name)
)
SELECT row_number() OVER (ORDER BY idx, pos NULLS FIRST, var_name, slot)::INT AS ordinal, var_name, idx, slot,
       var_name || '_' || idx AS group_name,
       var_name || '_' || idx || CASE WHEN max_occ > 1 THEN '_' || slot ELSE '' END AS column_name,
       NOT contains(lower(var_name), 'date') AS nominal, contains(lower(var_name), 'date') AS date_var
FROM slots
