WITH field AS (
    SELECT source_file, line_no, client_sample_id,
           nullif(regexp_extract(client_sample_id, '\d{2}[A-Z]{3}\d{7}'), '') AS bottle
    FROM lab_rows
    WHERE NOT coalesce(regexp_replace(sample_type_desc, '^\s+|\s+$', '', 'g') IN @@LAB_CONTROLS@@, false)
),
registered AS (
    SELECT DISTINCT b.sample_number FROM field_events e JOIN event_bottles b ON b.event_id = e.event_id
)
SELECT source_file, line_no, client_sample_id, bottle,
       CASE WHEN bottle IS NULL THEN 'unreadable bottle number' ELSE 'bottle not in register' END AS reason
FROM field
WHERE bottle IS NULL OR bottle NOT IN (SELECT sample_number FROM registered)
