SELECT regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') AS sample_type_desc, count(*) AS n
FROM lab_rows GROUP BY 1
