-- uses: answer_cells
WITH RECURSIVE holders AS (
    SELECT patient_id, kind, lower(trim(text, ' ')) AS key
    FROM (
        SELECT id AS patient_id, 'subject' AS kind, idsubj AS text FROM patients
        UNION
        SELECT f.patient_id, 'card', c.value
        FROM answer_cells c JOIN dictionary_entries d USING (input_id) JOIN forms f ON f.id = c.form_id
        WHERE d.name = 'code_carte' AND f.patient_id IN (SELECT id FROM patients)
    )
    WHERE key <> ''
), reached(patient_id, other_id) AS (
    SELECT id, id FROM patients
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reached r JOIN holders a ON a.patient_id = r.other_id JOIN holders b USING (kind, key)
)
SELECT patient_id, min(other_id) AS person_id, count(*) AS n_patients FROM reached GROUP BY patient_id
