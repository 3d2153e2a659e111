-- uses: typed_numbers
SELECT input_id, column_name, count(number) AS n_numbers, count(*) FILTER (typed = '') AS n_blank,
       count(*) - n_numbers - n_blank AS n_other, min(number)::DOUBLE AS minimum, max(number)::DOUBLE AS maximum,
       avg(number::DOUBLE) AS mean, median(number::DOUBLE) AS median, stddev_samp(number::DOUBLE) AS sd
FROM typed_numbers
GROUP BY input_id, column_name
HAVING n_numbers > 0
