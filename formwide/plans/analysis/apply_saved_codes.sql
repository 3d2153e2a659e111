-- uses: extend_saved_codes
SELECT v.form_id, v.ordinal, v.column_name, v.value, c.code, c.code IS NULL AS unseen
FROM history_categories v
LEFT JOIN extend_saved_codes c ON c.ordinal = v.ordinal AND c.value = v.value AND c.delivery = 1
WHERE v.delivery > 1 AND v.value <> ''
