-- uses: history_categories
SELECT ordinal, value, column_name, count(*) AS n_forms,
       CASE WHEN value <> '' THEN row_number() OVER (PARTITION BY ordinal, value = '' ORDER BY value)::INT END AS code,
       row_number() OVER (PARTITION BY ordinal ORDER BY value)::INT AS code_with_blank
FROM history_categories
GROUP BY ordinal, value, column_name
