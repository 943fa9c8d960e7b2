WITH pieces AS (
  SELECT DISTINCT rid, piece FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(flag, ' ')) AS piece FROM lab_rows WHERE flag IS NOT NULL
  ) WHERE piece <> ''
)
SELECT piece AS lab_flag, count(*) AS n_rows
FROM pieces WHERE piece NOT IN (SELECT lab_flag FROM flag_map WHERE std_flags IS NOT NULL)
GROUP BY 1
