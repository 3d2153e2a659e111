-- uses: collapse_choice_questions
WITH answers AS (
    SELECT form_id, elem_id, single_input_id AS answer FROM collapse_choice_questions
    WHERE single_input_id IN (SELECT input_id FROM dictionary_entries WHERE form_type_id = 1)
), observed AS (
    SELECT a.elem_id AS elem_a, b.elem_id AS elem_b, a.answer AS answer_a, b.answer AS answer_b, count(*) AS n
    FROM answers a JOIN answers b ON b.form_id = a.form_id AND a.elem_id < b.elem_id
    GROUP BY ALL
), expected AS (
    SELECT *, total_a * total_b / sum(n) OVER (PARTITION BY elem_a, elem_b) AS e
    FROM (SELECT elem_a, elem_b, answer_a, sum(n) AS total_a FROM observed GROUP BY ALL)
    JOIN (SELECT elem_a, elem_b, answer_b, sum(n) AS total_b FROM observed GROUP BY ALL) USING (elem_a, elem_b)
    LEFT JOIN observed USING (elem_a, elem_b, answer_a, answer_b)
)
SELECT elem_a, elem_b, sum(n)::BIGINT AS n_forms, count(DISTINCT answer_a)::INT AS levels_a,
       count(DISTINCT answer_b)::INT AS levels_b, sum(pow(coalesce(n, 0) - e, 2) / e) AS chi_square,
       sqrt(chi_square / n_forms / nullif(least(levels_a, levels_b) - 1, 0)) AS cramers_v
FROM expected
GROUP BY elem_a, elem_b
