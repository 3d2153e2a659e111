-- uses: mode_columns
WITH blocks AS (
    SELECT mode, column_no,
           [replace(template, '#', column_name) FOR template IN if(kind = 'date', ['ALTER TYPE #(date9).'], [
               'AUTORECODE # /INTO #Rc /BLANK missing /PRINT.', 'ADD FILES FILE */KEEP idsubj TO # #Rc ALL.',
               'EXECUTE.', 'DELETE VARIABLES #.', 'RENAME VARIABLES (#Rc=#).', 'VARIABLE LEVEL # (ORDINAL).'
           ])] AS lines
    FROM mode_columns
    WHERE mode <> 'all' AND kind <> 'text'
    UNION ALL
    SELECT unnest(['full', 'subset', 'history']), NULL, ['ALTER TYPE date_formulaire(date9).', 'DELETE VARIABLES FIN.']
)
SELECT mode, generate_subscripts(script, 1)::INT AS line_no, unnest(script) AS line
FROM (SELECT mode, flatten(list(lines ORDER BY column_no NULLS LAST)) AS script FROM blocks GROUP BY mode)
