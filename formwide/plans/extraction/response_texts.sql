SELECT id AS response_id, 'val' AS field, val AS text FROM form_responses WHERE val IS NOT NULL
UNION
SELECT id, 'resp_precision', resp_precision FROM form_responses WHERE resp_precision IS NOT NULL
