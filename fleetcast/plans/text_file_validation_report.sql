-- Per delivered file: line counts by outcome and which scans accept it.
WITH tokens AS (
    SELECT source_file, line_no, line,
           regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^\s\pZ\x{85}\x{0B}]+') AS t
    FROM raw_telemetry_lines
), judged AS (
    SELECT *, len(t) AS n,
           coalesce(regexp_matches(t[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)
             AND coalesce(regexp_matches(t[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS ids_ok,
           coalesce(t[1] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None'), false) OR coalesce(t[2] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None'), false) AS ids_marked,
           len(t) >= 26 AND list_bool_and(list_transform(t[3:26], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR x IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None'))) AS channels_ok,
           len(t) <= 26 OR list_bool_and(list_transform(t[27:len(t)], lambda x: x IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None'))) AS extras_ok
    FROM tokens
), rules AS (
    SELECT *, n = 0 AS blank,
           n = 26 AND ids_ok AND channels_ok AS strict_ok,
           n >= 26 AND ids_ok AND channels_ok AND extras_ok AS tolerant_ok
    FROM judged
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND strict_ok) AS strict_valid,
       count(*) FILTER (WHERE NOT blank AND tolerant_ok) AS tolerant_valid,
       count(*) FILTER (WHERE NOT blank AND strict_ok) = count(*) FILTER (WHERE NOT blank) AS strict_accepted,
       count(*) FILTER (WHERE NOT blank AND tolerant_ok) = count(*) FILTER (WHERE NOT blank) AS tolerant_accepted,
       min(line_no) FILTER (WHERE NOT blank AND NOT tolerant_ok)::BIGINT AS first_bad_line
FROM rules GROUP BY source_file
