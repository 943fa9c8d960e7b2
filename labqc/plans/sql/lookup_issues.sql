WITH repeated AS (
    SELECT 'event_bottles' AS table_name, coalesce(sample_number, 'NA') AS detail
    FROM event_bottles GROUP BY sample_number HAVING count(*) > 1
    UNION ALL
    SELECT 'field_events', coalesce(event_name, 'NA') FROM field_events GROUP BY event_name HAVING count(*) > 1
    UNION ALL
    SELECT 'site_list', site_name FROM site_list GROUP BY site_name HAVING count(*) > 1
    UNION ALL
    SELECT 'unit_factors', concat_ws(' | ', coalesce(result_value_units, 'NA'), coalesce(medium, 'NA'),
                                     coalesce(sample_fraction, 'NA'), coalesce(parameter_name, 'NA'))
    FROM unit_factors GROUP BY result_value_units, medium, sample_fraction, parameter_name HAVING count(*) > 1
    UNION ALL
    SELECT 'method_map', concat_ws(' | ', coalesce(lower(analyte), 'NA'), coalesce(lower(matrix), 'NA'),
                                   coalesce(lower(prep_type), 'NA'), coalesce(lower(analysis_method), 'NA'))
    FROM method_map GROUP BY lower(analyte), lower(matrix), lower(prep_type), lower(analysis_method) HAVING count(*) > 1
    UNION ALL
    SELECT 'flag_map', coalesce(lab_flag, 'NA') FROM flag_map GROUP BY lab_flag HAVING count(*) > 1
    UNION ALL
    SELECT 'qualifier_codes', coalesce(lookup_code, 'NA') FROM qualifier_codes GROUP BY lookup_code HAVING count(*) > 1
),
lim AS (
    SELECT analyte_code, analysis, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date FROM analyte_limits
),
overlap_pairs AS (
    SELECT concat_ws(' | ', a.analyte_code, a.analysis, b.analysis) AS detail
    FROM lim a JOIN lim b ON a.analyte_code = b.analyte_code
     AND (a.start_date, a.end_date, a.analysis) < (b.start_date, b.end_date, b.analysis)
     AND a.start_date <= b.end_date AND b.start_date <= a.end_date
),
ordered AS (
    SELECT analyte_code, start_date,
           max(end_date) OVER (PARTITION BY analyte_code ORDER BY start_date, end_date, analysis
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM lim
)
SELECT table_name, 'repeated key' AS issue, detail FROM repeated
UNION ALL
SELECT 'analyte_limits', 'overlapping validity', detail FROM overlap_pairs
UNION ALL
SELECT 'analyte_limits', 'validity gap',
       concat_ws(' | ', analyte_code, strftime(prev_end + 1, '%Y-%m-%d'), strftime(start_date - 1, '%Y-%m-%d'))
FROM ordered WHERE start_date > prev_end + 1
