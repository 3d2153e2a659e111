-- uses: exported_lines
SELECT is_header, line FROM exported_lines WHERE mode = 'full'
