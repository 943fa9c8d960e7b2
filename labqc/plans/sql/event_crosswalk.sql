SELECT e.event_id, b.sample_number, e.event_name, e.notes
FROM field_events e LEFT JOIN event_bottles b ON e.event_id = b.event_id
