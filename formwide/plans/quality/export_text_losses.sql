-- uses: entry_columns, answer_cells, text_edits
SELECT e.form_type_id, input_id, is_detail, e.column_name, count(*) AS n_filled,
       count(*) FILTER (regexp_matches(text, '\([Pp]r[^)]*\)|: *$')) AS n_shortened,
       count(*) FILTER (trim(cleaned, ' ') = '') AS n_emptied,
       count(*) FILTER (len(string_split(exported, '?')) > len(string_split(cleaned, '?'))) AS n_garbled
FROM answer_cells c
JOIN entry_columns e USING (input_id)
JOIN text_edits ON text = if(is_detail, c.detail, c.value)
WHERE trim(text, ' ') <> ''
GROUP BY 1, 2, 3, 4
HAVING n_shortened > 0 OR n_garbled > 0
