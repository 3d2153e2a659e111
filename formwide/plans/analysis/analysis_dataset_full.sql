-- uses: analysis_records
SELECT * EXCLUDE (mode) FROM analysis_records WHERE mode = 'full'
