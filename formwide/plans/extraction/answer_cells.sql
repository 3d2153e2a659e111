-- uses: counted_responses
SELECT form_id, input_id, form_type_id, column_name, response_id, value, detail
FROM counted_responses
QUALIFY row_number() OVER (PARTITION BY form_id, input_id ORDER BY response_id DESC) = 1
