SELECT 'site_list' AS table_name, count(*) AS n_rows FROM site_list
UNION ALL SELECT 'field_events', count(*) FROM field_events
UNION ALL SELECT 'event_bottles', count(*) FROM event_bottles
UNION ALL SELECT 'unit_factors', count(*) FROM unit_factors
UNION ALL SELECT 'method_map', count(*) FROM method_map
UNION ALL SELECT 'flag_map', count(*) FROM flag_map
UNION ALL SELECT 'qualifier_codes', count(*) FROM qualifier_codes
