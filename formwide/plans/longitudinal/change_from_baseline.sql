-- uses: kept_forms, typed_numbers
WITH measured AS (
    SELECT * FROM typed_numbers JOIN kept_forms USING (form_id) WHERE number IS NOT NULL
), baselines AS (
    SELECT patient_id, name, first(number ORDER BY ordinal) AS number
    FROM measured
    WHERE form_type_id = 1 AND visit_month = 0
    GROUP BY patient_id, name
)
SELECT form_id, input_id, patient_id, visit_month, name, m.number::DOUBLE AS number, b.number::DOUBLE AS baseline,
       (m.number - b.number)::DOUBLE AS change
FROM measured m LEFT JOIN baselines b USING (patient_id, name)
WHERE form_type_id = 3
