-- uses: archived_files
SELECT *, string_split(line, ';') AS fields, fields[1] AS idsubj,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN fields[-1] <> 'FIN' THEN 'bad_terminator'
            WHEN len(fields) <> len(names) THEN 'field_count'
            ELSE 'accepted' END AS outcome
FROM (SELECT line_id, file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM archive_lines)
JOIN archived_files USING (file_name)
WHERE line <> '' AND line IS DISTINCT FROM header
