SELECT coalesce(replace(replace(replace(replace(idsubj, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
                'NULL') AS line
FROM patients
