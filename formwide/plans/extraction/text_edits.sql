-- uses: response_texts, history_slot_columns
-- Every text that can reach an extract, as cleaned, as converted, and as exported (cleaned, then converted).
WITH texts AS (
    SELECT text FROM response_texts
    UNION SELECT unnest([label, column_name, column_name || '_pr']) FROM dictionary_entries
    UNION SELECT column_name FROM history_slot_columns
    UNION SELECT ''
), cleaning AS (
    SELECT text,
           replace(replace(replace(replace(replace(text, ';', '|'), '\', '\\'), chr(9), '\t'), chr(10), '\n'),
                   chr(13), '\r') AS escaped,
           regexp_replace(regexp_replace(escaped, ' *\([Pp]r[^)]*\)', '', 'g'), ' *: *$', '') AS cleaned,
           [regexp_replace(replace(replace(replace(replace(translate(t, '‘’“”–—', '''''""--'), '…', '...'),
                                                   'œ', 'oe'), 'Œ', 'OE'), '€', 'EUR'),
                           '[^\x00-\xFF]', '?', 'g') FOR t IN [text, cleaned]] AS latin1
    FROM texts
)
SELECT text, cleaned, latin1[1] AS converted, latin1[2] AS exported FROM cleaning
