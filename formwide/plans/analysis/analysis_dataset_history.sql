-- uses: analysis_records
SELECT * EXCLUDE (mode, texts) FROM analysis_records WHERE mode = 'history'
