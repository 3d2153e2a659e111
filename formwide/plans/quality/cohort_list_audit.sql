-- uses: read_cohort_list
SELECT CASE WHEN c.idsubj IS NULL THEN 'malformed' WHEN first_line_no < line_no THEN 'repeated'
            WHEN n_patients = 0 THEN 'unknown_subject' WHEN n_patients > 1 THEN 'shared_id' END AS finding,
       entry AS idsubj, line_no, NULL::BIGINT AS patient_id
FROM (SELECT line_no, trim(raw_line, ' ' || chr(9) || chr(13)) AS entry FROM cohort_lines)
LEFT JOIN read_cohort_list c ON c.idsubj = entry
WHERE entry NOT IN ('', '000000') AND finding IS NOT NULL
UNION ALL
SELECT 'not_listed', idsubj, NULL, id
FROM patients ANTI JOIN read_cohort_list USING (idsubj)
WHERE idsubj IS DISTINCT FROM '000000' AND id IN (SELECT patient_id FROM forms WHERE form_type_id = 1)
