-- uses: cohort_records, mode_columns
SELECT *
FROM (VALUES ('full', 1), ('subset', 3), ('history', 11) UNION SELECT mode, form_type_id FROM mode_columns)
    modes(mode, form_type_id)
LEFT JOIN cohort_records USING (form_type_id)
