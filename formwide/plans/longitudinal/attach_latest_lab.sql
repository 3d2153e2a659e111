-- uses: answer_cells
WITH labs AS (
    SELECT f.id, f.patient_id, f.form_date,
           coalesce(list(coalesce(c.value, '') ORDER BY d.ordinal) FILTER (d.input_id IS NOT NULL), []) AS lab_values
    FROM forms f
    LEFT JOIN dictionary_entries d USING (form_type_id)
    LEFT JOIN answer_cells c ON c.form_id = f.id AND c.input_id = d.input_id
    WHERE f.form_type_id = 5
    GROUP BY 1, 2, 3
)
SELECT f.id AS form_id, f.patient_id, l.id AS lab_form_id, (f.form_date - l.form_date)::INT AS days_since, lab_values
FROM forms f LEFT JOIN labs l ON l.patient_id = f.patient_id AND l.form_date <= f.form_date
WHERE f.form_type_id = 3
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY l.form_date DESC, l.id DESC) = 1
