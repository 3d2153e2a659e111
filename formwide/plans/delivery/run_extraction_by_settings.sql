-- uses: cohort_records, write_recode_scripts, write_label_scripts
SELECT s.*,
       'extr_' || coalesce(t.code, s.form_type_id::VARCHAR) || '_2025-01-15_09~30~05.csv' AS output_name,
       (SELECT count(*) FROM cohort_records r WHERE r.form_type_id = s.form_type_id) AS n_records,
       (SELECT count(*) + 4 FROM mode_columns c WHERE c.mode = s.mode)::INT AS n_fields,
       (SELECT count(*) FROM write_recode_scripts w WHERE w.mode = s.mode)::INT AS recode_lines,
       (SELECT count(*) FROM write_label_scripts w WHERE w.mode = s.mode)::INT AS label_lines
FROM (VALUES (false, false, 'full', 1::BIGINT), (false, true, 'history', 11), (true, false, 'subset', 3),
             (true, true, 'subset', 3)) s(do_subset, do_history, mode, form_type_id)
LEFT JOIN form_types t ON t.id = s.form_type_id
