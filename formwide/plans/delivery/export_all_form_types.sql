-- uses: exported_lines
SELECT form_type_id, 'extr_' || coalesce(code, id::VARCHAR) || '_2025-01-15_09~30~05' AS tag, is_header, line
FROM exported_lines JOIN form_types ON id = form_type_id
WHERE mode = 'all'
