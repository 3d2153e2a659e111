-- uses: text_edits
SELECT response_id, field, cleaned, cleaned <> text AS changed FROM response_texts JOIN text_edits USING (text)
