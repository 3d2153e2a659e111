-- uses: answer_cells
WITH RECURSIVE boxes AS (
    SELECT input_id, list(form_id) AS form_ids
    FROM answer_cells
    WHERE input_id IN (SELECT input_id FROM dictionary_entries
                       WHERE form_type_id = 3 AND nominal AND question_type = 'cb')
    GROUP BY input_id
), baskets AS (
    SELECT len(list_distinct(flatten(list(form_ids)))) AS n FROM boxes
), frequent(inputs, form_ids) AS (
    SELECT [input_id], form_ids FROM boxes
    UNION ALL
    SELECT list_append(inputs, input_id), list_intersect(f.form_ids, b.form_ids)
    FROM frequent f JOIN boxes b ON b.input_id > f.inputs[-1]
    WHERE 20 * len(list_intersect(f.form_ids, b.form_ids)) >= (SELECT n FROM baskets)
)
SELECT array_to_string(inputs, ',') AS input_ids, len(inputs)::INT AS n_options, len(form_ids) AS n_forms,
       len(form_ids) / (SELECT n FROM baskets) AS support
FROM frequent
WHERE len(inputs) > 1
