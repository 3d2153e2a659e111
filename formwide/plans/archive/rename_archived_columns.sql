-- uses: load_archived_extracts
WITH renames AS (
    SELECT long_name, min(short_name) AS short_name
    FROM (SELECT trim(long_name, ' ' || chr(13)) AS long_name, trim(short_name, ' ' || chr(13)) AS short_name
          FROM rename_vars)
    WHERE long_name <> '' AND short_name <> ''
    GROUP BY long_name
    HAVING count(DISTINCT short_name) = 1
), header_fields AS (
    SELECT file_name, field_no, names[field_no] AS old_name,
           regexp_replace(regexp_replace(old_name, '_pr$', ''), '__\d+$', '') AS stem
    FROM (SELECT *, unnest(range(2, len(names)))::INT AS field_no FROM archived_files)
)
SELECT h.file_name, h.field_no, old_name,
       coalesce(short_name || old_name[length(stem) + 1:], old_name) AS new_name, count(v.line_id) AS n_filled
FROM header_fields h
LEFT JOIN renames ON long_name = stem
LEFT JOIN load_archived_extracts v USING (file_name, field_no)
GROUP BY ALL
