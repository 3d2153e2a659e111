-- uses: history_categories
SELECT ordinal, value, column_name,
       row_number() OVER (PARTITION BY ordinal ORDER BY min(delivery), value)::INT AS code, min(delivery) AS delivery
FROM history_categories
WHERE value <> ''
GROUP BY ordinal, value, column_name
