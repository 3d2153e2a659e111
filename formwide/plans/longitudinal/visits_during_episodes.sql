-- uses: episode_table
SELECT f.id AS form_id, f.patient_id, count(*) FILTER (form_date BETWEEN start_date AND end_date) AS n_active,
       count(*) FILTER (end_date < form_date) AS n_ended,
       (min(form_date - end_date) FILTER (end_date < form_date))::INT AS days_since_last
FROM forms f LEFT JOIN episode_table e ON e.patient_id = f.patient_id AND e.n_days IS NOT NULL
WHERE f.form_type_id = 3 AND f.patient_id IS NOT NULL AND f.form_date IS NOT NULL
GROUP BY f.id, f.patient_id
