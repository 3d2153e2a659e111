WITH links(child_table, child_column, parent_table) AS (
    VALUES ('form_parts', 'form_type_id', 'form_types'), ('forms', 'form_type_id', 'form_types'),
           ('form_part_elems', 'form_part_id', 'form_parts'),
           ('form_part_elem_inputs', 'form_part_elem_id', 'form_part_elems'), ('forms', 'patient_id', 'patients'),
           ('form_responses', 'form_id', 'forms'),
           ('form_responses', 'form_part_elem_input_id', 'form_part_elem_inputs')
), children(child_table, parent_table, id, target) AS (
    SELECT 'form_parts', 'form_types', id, form_type_id FROM form_parts
    UNION SELECT 'forms', 'form_types', id, form_type_id FROM forms
    UNION SELECT 'form_part_elems', 'form_parts', id, form_part_id FROM form_part_elems
    UNION SELECT 'form_part_elem_inputs', 'form_part_elems', id, form_part_elem_id FROM form_part_elem_inputs
    UNION SELECT 'forms', 'patients', id, patient_id FROM forms
    UNION SELECT 'form_responses', 'forms', id, form_id FROM form_responses
    UNION SELECT 'form_responses', 'form_part_elem_inputs', id, form_part_elem_input_id FROM form_responses
), parents(parent_table, id) AS (
    SELECT 'form_types', id FROM form_types
    UNION SELECT 'form_parts', id FROM form_parts
    UNION SELECT 'form_part_elems', id FROM form_part_elems
    UNION SELECT 'form_part_elem_inputs', id FROM form_part_elem_inputs
    UNION SELECT 'patients', id FROM patients
    UNION SELECT 'forms', id FROM forms
)
SELECT l.child_table, l.child_column, count(c.id) AS n_rows, count(c.id) - count(c.target) AS n_null,
       count(c.target) - count(p.id) AS n_dangling, count(DISTINCT c.target) - count(DISTINCT p.id) AS n_missing_ids,
       (SELECT count(*) FROM parents WHERE parent_table = l.parent_table) - count(DISTINCT p.id) AS n_childless
FROM links l
LEFT JOIN children c ON c.child_table = l.child_table AND c.parent_table = l.parent_table
LEFT JOIN parents p ON p.parent_table = l.parent_table AND p.id = c.target
GROUP BY l.child_table, l.child_column, l.parent_table
