-- uses: subject_visits
SELECT e.enrol_quarter, e.visit_month, count(DISTINCT e.patient_id) AS n_enrolled,
       count(DISTINCT e.patient_id) FILTER (f.visit_month = e.visit_month) AS n_attended,
       count(DISTINCT e.patient_id) FILTER (f.visit_month >= e.visit_month) AS n_retained,
       n_retained / n_enrolled AS retention
FROM (
    SELECT patient_id, date_trunc('quarter', min(form_date))::DATE AS enrol_quarter,
           unnest(range(3, 37, 3))::INT AS visit_month
    FROM forms
    WHERE form_type_id = 1 AND form_date IS NOT NULL AND patient_id IN (SELECT patient_id FROM subject_visits)
    GROUP BY patient_id
) e
LEFT JOIN forms f ON f.patient_id = e.patient_id AND f.form_type_id = 3
GROUP BY e.enrol_quarter, e.visit_month
