-- uses: mode_columns
SELECT mode, row_number() OVER (PARTITION BY mode ORDER BY column_no)::INT AS line_no,
       printf('VARIABLE LABELS %s ''%s''.', column_name, label) AS line
FROM mode_columns
WHERE mode <> 'all' AND NOT is_detail
