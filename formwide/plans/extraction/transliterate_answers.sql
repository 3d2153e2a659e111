-- uses: text_edits
SELECT response_id, field, converted, (len(string_split(converted, '?')) - len(string_split(text, '?')))::INT AS n_lost
FROM response_texts JOIN text_edits USING (text)
