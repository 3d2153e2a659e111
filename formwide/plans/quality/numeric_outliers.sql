-- uses: typed_numbers
SELECT form_id, input_id, column_name, number::DOUBLE AS number, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       if(n.number < q.q1, 'low', 'high') AS side
FROM typed_numbers n
JOIN (
    SELECT input_id, list(number ORDER BY number)[(count(*) + 3) // 4] AS q1,
           list(number ORDER BY number)[(3 * count(*) + 3) // 4] AS q3
    FROM typed_numbers
    WHERE number IS NOT NULL
    GROUP BY input_id
) q USING (input_id)
WHERE n.number NOT BETWEEN 4 * q.q1 - 3 * q.q3 AND 4 * q.q3 - 3 * q.q1
