SELECT file_name, CASE WHEN first_line LIKE 'idsubj;%' AND first_line LIKE '%;FIN' THEN first_line END AS header,
       string_split(header, ';') AS names,
       CASE WHEN regexp_full_match(file_name, '(?s)extr_.+_\d{4}-\d\d-\d\d_([01]\d|2[0-3])~[0-5]\d~[0-5]\d\.csv')
                 AND file_name[-23:-20] <> '0000'
            THEN timezone('UTC', try_strptime(file_name[-23:-5], '%Y-%m-%d_%H~%M~%S')) END AS run_at,
       CASE WHEN run_at IS NOT NULL THEN file_name[6:-25] END AS form_code
FROM (
    SELECT file_name,
           first(regexp_replace(raw_line, '\r$', '') ORDER BY line_no, line_id)
               FILTER (raw_line NOT IN ('', chr(13))) AS first_line
    FROM archive_lines
    GROUP BY file_name
)
