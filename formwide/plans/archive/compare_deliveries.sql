-- uses: rename_archived_columns
WITH pairs AS (
    SELECT file_name AS new_file, lag(file_name) OVER (PARTITION BY form_code ORDER BY run_at) AS old_file
    FROM archived_files
    WHERE header IS NOT NULL AND run_at IS NOT NULL
    QUALIFY old_file IS NOT NULL
), sides AS (
    SELECT *, unnest([new_file, old_file]) AS file_name FROM pairs
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name, idsubj, mois_visite ORDER BY line_no, line_id)::INT AS record_no
    FROM (
        SELECT *, coalesce(fields[list_position(names, 'mois_visite')], '') AS mois_visite
        FROM archived_records
        WHERE outcome = 'accepted'
        QUALIFY row_number() OVER (PARTITION BY file_name, line ORDER BY line_no, line_id) = 1
    )
), both_records AS (
    SELECT new_file, old_file, idsubj, mois_visite, record_no,
           max(line) FILTER (file_name = old_file) AS old_line, max(line) FILTER (file_name = new_file) AS new_line
    FROM sides JOIN numbered USING (file_name)
    GROUP BY ALL
), both_columns AS (
    SELECT new_file, old_file, new_name AS column_name,
           min(field_no) FILTER (file_name = old_file) AS old_no, min(field_no) FILTER (file_name = new_file) AS new_no
    FROM sides JOIN rename_archived_columns USING (file_name)
    GROUP BY ALL
)
SELECT new_file, 'cell_changed' AS change, idsubj, mois_visite, record_no, column_name, old_file,
       string_split(old_line, ';')[old_no] AS old_value, string_split(new_line, ';')[new_no] AS new_value
FROM both_records JOIN both_columns USING (new_file, old_file)
WHERE old_value <> new_value
UNION ALL
SELECT new_file, if(old_line IS NULL, 'record_added', 'record_removed'), idsubj, mois_visite, record_no, NULL, old_file,
       old_line, new_line
FROM both_records
WHERE old_line IS NULL OR new_line IS NULL
UNION ALL
SELECT new_file, if(old_no IS NULL, 'column_added', 'column_removed'), NULL, NULL, NULL, column_name, old_file,
       NULL, NULL
FROM both_columns
WHERE old_no IS NULL OR new_no IS NULL
