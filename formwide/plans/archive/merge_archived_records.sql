-- uses: rename_archived_columns
SELECT w.form_code, w.idsubj, w.file_name, w.n_records,
       coalesce(list(new_name ORDER BY v.field_no) FILTER (v.field_no IS NOT NULL), []) AS column_names,
       coalesce(list(value ORDER BY v.field_no) FILTER (v.field_no IS NOT NULL), []) AS vals
FROM (
    SELECT form_code, idsubj, file_name, line_id, count(*) OVER (PARTITION BY form_code, idsubj) AS n_records
    FROM archived_records
    WHERE outcome = 'accepted' AND run_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY form_code, idsubj ORDER BY run_at DESC, line_no DESC, line_id DESC) = 1
) w
LEFT JOIN load_archived_extracts v USING (line_id)
LEFT JOIN rename_archived_columns c ON c.file_name = v.file_name AND c.field_no = v.field_no
GROUP BY 1, 2, 3, 4
