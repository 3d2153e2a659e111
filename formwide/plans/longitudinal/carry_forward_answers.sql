-- uses: kept_forms, typed_numbers
SELECT patient_id, input_id, scheduled AS visit_month, arg_max(value, seen) AS value, max(seen) AS source_month,
       max(seen) < scheduled AS carried
FROM (
    SELECT patient_id, input_id, value, visit_month AS seen, unnest(range(3, 37, 3))::INT AS scheduled
    FROM typed_numbers JOIN kept_forms k USING (form_id)
    WHERE k.form_type_id = 3 AND typed <> ''
)
WHERE seen <= scheduled
GROUP BY patient_id, input_id, scheduled
