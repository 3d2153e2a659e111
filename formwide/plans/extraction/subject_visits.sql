-- uses: cohort_records
SELECT * FROM cohort_records WHERE form_type_id IN (1, 3, 11)
