-- uses: kept_forms, prefix_selected_variables, answer_cells
WITH visits AS (
    SELECT * FROM kept_forms WHERE form_type_id = 3 AND list_contains(range(3, 37, 3), visit_month)
)
SELECT p.patient_id, count(DISTINCT v.form_id)::INT AS n_visits,
       coalesce(list(if(v.form_id IS NULL, NULL, coalesce(c.value, '')) ORDER BY p.visit_month, s.ordinal)
                    FILTER (s.input_id IS NOT NULL), []) AS cells
FROM (SELECT DISTINCT patient_id, unnest(range(3, 37, 3)) AS visit_month FROM visits) p
LEFT JOIN visits v USING (patient_id, visit_month)
LEFT JOIN prefix_selected_variables s ON true
LEFT JOIN answer_cells c ON c.form_id = v.form_id AND c.input_id = s.input_id
GROUP BY p.patient_id
