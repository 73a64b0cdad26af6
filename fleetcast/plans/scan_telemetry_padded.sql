-- Typed rows with width from each file's first non-blank line; short lines padded with NULL.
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
), padded AS (
    SELECT *, n > 0 AS nonblank,
           n >= 2 AND n <= 26 AND ids_ok
             AND coalesce(list_bool_and(list_transform(t[3:least(n, 26)], lambda x: regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR x IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None'))), true) AS line_ok
    FROM judged
), rules AS (
    SELECT *, n = 0 AS blank,
           n = 26 AND ids_ok AND channels_ok AS strict_ok,
           n >= 26 AND ids_ok AND channels_ok AND extras_ok AS tolerant_ok
    FROM judged
), verdict AS (
    SELECT source_file, arg_min(n, line_no) AS width, bool_and(line_ok) AS all_ok
    FROM padded WHERE nonblank GROUP BY source_file
)
SELECT source_file, line_no::BIGINT AS line_no,
       trunc(TRY_CAST(t[1] AS DOUBLE))::BIGINT AS unit,
       trunc(TRY_CAST(t[2] AS DOUBLE))::BIGINT AS cycle,
       CASE WHEN t[3] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[3] AS DOUBLE) END AS setting_1,
       CASE WHEN t[4] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[4] AS DOUBLE) END AS setting_2,
       CASE WHEN t[5] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[5] AS DOUBLE) END AS setting_3,
       CASE WHEN t[6] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[6] AS DOUBLE) END AS s01,
       CASE WHEN t[7] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[7] AS DOUBLE) END AS s02,
       CASE WHEN t[8] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[8] AS DOUBLE) END AS s03,
       CASE WHEN t[9] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[9] AS DOUBLE) END AS s04,
       CASE WHEN t[10] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[10] AS DOUBLE) END AS s05,
       CASE WHEN t[11] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[11] AS DOUBLE) END AS s06,
       CASE WHEN t[12] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[12] AS DOUBLE) END AS s07,
       CASE WHEN t[13] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[13] AS DOUBLE) END AS s08,
       CASE WHEN t[14] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[14] AS DOUBLE) END AS s09,
       CASE WHEN t[15] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[15] AS DOUBLE) END AS s10,
       CASE WHEN t[16] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[16] AS DOUBLE) END AS s11,
       CASE WHEN t[17] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[17] AS DOUBLE) END AS s12,
       CASE WHEN t[18] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[18] AS DOUBLE) END AS s13,
       CASE WHEN t[19] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[19] AS DOUBLE) END AS s14,
       CASE WHEN t[20] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[20] AS DOUBLE) END AS s15,
       CASE WHEN t[21] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[21] AS DOUBLE) END AS s16,
       CASE WHEN t[22] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[22] AS DOUBLE) END AS s17,
       CASE WHEN t[23] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[23] AS DOUBLE) END AS s18,
       CASE WHEN t[24] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[24] AS DOUBLE) END AS s19,
       CASE WHEN t[25] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[25] AS DOUBLE) END AS s20,
       CASE WHEN t[26] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE TRY_CAST(t[26] AS DOUBLE) END AS s21
FROM padded WHERE nonblank AND source_file IN (SELECT source_file FROM verdict WHERE width = 26 AND all_ok)
