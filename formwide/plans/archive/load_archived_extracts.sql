-- uses: archived_records
SELECT line_id, field_no, file_name, idsubj, names[field_no] AS column_name, fields[field_no] AS value
FROM (SELECT *, unnest(range(2, len(fields)))::INT AS field_no FROM archived_records WHERE outcome = 'accepted')
WHERE fields[field_no] <> ''
