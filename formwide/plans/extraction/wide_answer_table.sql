-- uses: entry_columns, answer_cells
SELECT p.id AS patient_id, f.id AS form_id, p.idsubj,
       coalesce(f.form_date::VARCHAR, '') AS date_formulaire, coalesce(f.visit_month::VARCHAR, '') AS mois_visite,
       coalesce(list(coalesce(if(e.is_detail, c.detail, c.value), '') ORDER BY e.ordinal, e.is_detail)
                    FILTER (e.input_id IS NOT NULL), []) AS cells
FROM patients p
LEFT JOIN forms f ON f.patient_id = p.id AND f.form_type_id = 1
LEFT JOIN entry_columns e ON e.form_type_id = 1
LEFT JOIN answer_cells c ON c.form_id = f.id AND c.input_id = e.input_id
WHERE p.idsubj IS DISTINCT FROM '000000'
GROUP BY 1, 2, 3, 4, 5
