-- uses: archived_records
SELECT f.file_name, f.form_code, f.run_at, len(f.names)::INT AS n_fields,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'no_header') AS n_no_header,
       count(*) FILTER (outcome = 'bad_terminator') AS n_bad_terminator,
       count(*) FILTER (outcome = 'field_count') AS n_field_count,
       count(DISTINCT idsubj) FILTER (outcome = 'accepted') AS n_subjects
FROM archived_files f LEFT JOIN archived_records r USING (file_name)
GROUP BY ALL
