-- uses: subject_visits, counted_responses, entry_columns
SELECT v.idsubj, count(DISTINCT (v.patient_id, v.form_id)) AS n_records, expected.n AS n_expected,
       (sum(1 + d.has_detail::INT) - expected.n)::BIGINT AS n_surplus,
       sum(if(r.response_id IS NOT NULL
              AND (NOT d.nominal AND r.val IS NULL OR d.has_detail AND r.resp_precision IS NULL),
              1 + d.has_detail::INT, 0))::BIGINT AS n_lost
FROM subject_visits v
JOIN dictionary_entries d USING (form_type_id)
JOIN (SELECT form_type_id, count(*) AS n FROM entry_columns GROUP BY 1) expected USING (form_type_id)
LEFT JOIN counted_responses r ON r.form_id = v.form_id AND r.input_id = d.input_id
WHERE v.form_type_id = 1
GROUP BY v.idsubj, expected.n
HAVING n_surplus > 0 OR n_lost > 0
