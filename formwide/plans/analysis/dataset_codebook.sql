-- uses: analysis_fields
SELECT c.mode, c.column_no, c.header_name AS column_name, c.kind, c.label,
       CASE WHEN c.kind = 'code' THEN 'ordinal' END AS level,
       CASE WHEN c.kind = 'code' THEN count(DISTINCT f.code)::INT END AS n_codes,
       count(*) FILTER (if(c.kind = 'date', f.day IS NOT NULL, f.typed <> '')) AS n_valid,
       count(f.field) - n_valid AS n_missing
FROM mode_columns c
LEFT JOIN analysis_fields f ON f.mode = c.mode AND f.column_no = c.column_no
WHERE c.mode <> 'all'
GROUP BY c.mode, c.column_no, c.header_name, c.kind, c.label
