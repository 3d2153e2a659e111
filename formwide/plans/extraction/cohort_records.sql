-- uses: read_cohort_list
SELECT s.patient_id, s.form_type_id, f.id AS form_id, s.idsubj, f.id IS NOT NULL AS form_exists,
       coalesce(f.form_date::VARCHAR, '') AS date_formulaire, coalesce(f.visit_month::VARCHAR, '') AS mois_visite
FROM (
    SELECT id AS patient_id, idsubj,
           unnest(list_distinct(list_concat([1, 3, 11], (SELECT list(id) FROM form_types))))::BIGINT AS form_type_id
    FROM patients
    WHERE idsubj IN (SELECT idsubj FROM read_cohort_list)
) s
LEFT JOIN forms f USING (patient_id, form_type_id)
