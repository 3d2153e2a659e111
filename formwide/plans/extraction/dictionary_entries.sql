SELECT *,
       CASE WHEN length(qualified_name) < 57 THEN qualified_name
            ELSE regexp_replace(replace(qualified_name, 'comportement_avec_partenaires_statut', 'caps'),
                                '([^_])[aeiou]', '\1', 'g') END AS column_name
FROM (
    SELECT i.id AS input_id, p.form_type_id, e.id AS elem_id, i.name, i.pos, i.val AS option_code,
           i.spss_var_name AS stored_name, e.type_resp_inputs AS question_type,
           row_number() OVER (PARTITION BY p.form_type_id
                              ORDER BY p.part_idx NULLS FIRST, e.elem_idx NULLS FIRST, i.pos NULLS FIRST,
                                       i.val NULLS FIRST, i.name, i.id)::INT AS ordinal,
           coalesce(i.text_fr, i.val::VARCHAR, i.pos::VARCHAR, '??') AS label,
           question_type IN ('cb', 'r', 'c') AND coalesce(i.text_fr, i.val::VARCHAR) IS NOT NULL
               AND NOT regexp_matches(lower(i.name), '(nom|name)$') AS nominal,
           contains(lower(i.name), 'date') AS date_var,
           i.type_fld_details IS NOT NULL AS has_detail,
           CASE WHEN nominal AND i.val IS NOT NULL THEN i.name || '__' || i.val ELSE i.name END AS qualified_name
    FROM form_part_elem_inputs i
    JOIN form_part_elems e ON e.id = i.form_part_elem_id
    JOIN form_parts p ON p.id = e.form_part_id
    WHERE i.name IS NOT NULL AND e.type_resp_inputs IS NOT NULL AND p.form_type_id IS NOT NULL
)
