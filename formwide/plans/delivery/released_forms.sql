-- uses: subject_visits, typed_numbers
-- The rows of a release, with the patient in place of the pseudonym.
WITH released AS (
    SELECT id AS form_id, patient_id, form_type_id, visit_month,
           (form_date - min(form_date) OVER (PARTITION BY patient_id))::INT AS study_day
    FROM forms
    WHERE id IN (SELECT form_id FROM subject_visits WHERE form_type_id IN (1, 3))
), cells AS (
    SELECT c.form_id, c.input_id, d.ordinal, d.column_name, c.value,
           d.nominal AND d.name IN ('scolarite', 'budget_loisirs') AS personal
    FROM answer_cells c
    JOIN dictionary_entries d ON d.input_id = c.input_id
    LEFT JOIN typed_numbers n ON n.form_id = c.form_id AND n.input_id = c.input_id
    WHERE d.name <> 'code_carte' AND (d.nominal OR n.number IS NOT NULL)
), profiles AS (
    SELECT patient_id, count(*) OVER (PARTITION BY profile) < 5 AS suppressed
    FROM (
        SELECT patient_id, list_sort(list(DISTINCT input_id) FILTER (personal)) AS profile
        FROM released LEFT JOIN cells USING (form_id)
        GROUP BY patient_id
    )
)
SELECT patient_id, form_type_id, visit_month, study_day, suppressed,
       coalesce(list(column_name ORDER BY ordinal) FILTER (shown), []) AS column_names,
       coalesce(list(value ORDER BY ordinal) FILTER (shown), []) AS vals
FROM (
    SELECT *, input_id IS NOT NULL AND NOT (suppressed AND personal) AS shown
    FROM released JOIN profiles USING (patient_id) LEFT JOIN cells USING (form_id)
)
GROUP BY form_id, patient_id, form_type_id, visit_month, study_day, suppressed
