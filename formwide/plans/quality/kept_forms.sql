SELECT patient_id, form_type_id, visit_month, max(id) AS form_id
FROM forms
WHERE patient_id IS NOT NULL AND form_type_id IS NOT NULL AND visit_month IS NOT NULL
GROUP BY ALL
