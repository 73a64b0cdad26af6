-- Predicted remaining life of every row of FD001's delivered test files (tolerant scan) under model 1001.
WITH scanned AS (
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
    ), accepted AS (
        SELECT source_file FROM rules WHERE regexp_extract(source_file, '([^/]*)$', 1) = (SELECT test_file FROM subset_catalog WHERE subset = 'FD001')
        GROUP BY source_file HAVING count(*) FILTER (WHERE NOT blank AND NOT tolerant_ok) = 0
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
    FROM rules WHERE NOT blank AND source_file IN (SELECT source_file FROM accepted)
), scored AS (
    SELECT source_file, line_no, unit, cycle, m.intercept,
           sum(m.coef * (coalesce(l.x, 0.0) - m.x_mean) / m.x_std) AS s
    FROM (
        SELECT * FROM (
            SELECT source_file, line_no, unit, cycle, setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_5, setting_1_roll_std_5, setting_2_roll_mean_5, setting_2_roll_std_5, setting_3_roll_mean_5, setting_3_roll_std_5, s01_roll_mean_5, s01_roll_std_5, s02_roll_mean_5, s02_roll_std_5, s03_roll_mean_5, s03_roll_std_5, s04_roll_mean_5, s04_roll_std_5, s05_roll_mean_5, s05_roll_std_5, s06_roll_mean_5, s06_roll_std_5, s07_roll_mean_5, s07_roll_std_5, s08_roll_mean_5, s08_roll_std_5, s09_roll_mean_5, s09_roll_std_5, s10_roll_mean_5, s10_roll_std_5, s11_roll_mean_5, s11_roll_std_5, s12_roll_mean_5, s12_roll_std_5, s13_roll_mean_5, s13_roll_std_5, s14_roll_mean_5, s14_roll_std_5, s15_roll_mean_5, s15_roll_std_5, s16_roll_mean_5, s16_roll_std_5, s17_roll_mean_5, s17_roll_std_5, s18_roll_mean_5, s18_roll_std_5, s19_roll_mean_5, s19_roll_std_5, s20_roll_mean_5, s20_roll_std_5, s21_roll_mean_5, s21_roll_std_5
            FROM (SELECT *,
                   avg(setting_1) OVER w AS setting_1_roll_mean_5,
                   coalesce(stddev_pop(setting_1) OVER w, 0.0) AS setting_1_roll_std_5,
                   avg(setting_2) OVER w AS setting_2_roll_mean_5,
                   coalesce(stddev_pop(setting_2) OVER w, 0.0) AS setting_2_roll_std_5,
                   avg(setting_3) OVER w AS setting_3_roll_mean_5,
                   coalesce(stddev_pop(setting_3) OVER w, 0.0) AS setting_3_roll_std_5,
                   avg(s01) OVER w AS s01_roll_mean_5,
                   coalesce(stddev_pop(s01) OVER w, 0.0) AS s01_roll_std_5,
                   avg(s02) OVER w AS s02_roll_mean_5,
                   coalesce(stddev_pop(s02) OVER w, 0.0) AS s02_roll_std_5,
                   avg(s03) OVER w AS s03_roll_mean_5,
                   coalesce(stddev_pop(s03) OVER w, 0.0) AS s03_roll_std_5,
                   avg(s04) OVER w AS s04_roll_mean_5,
                   coalesce(stddev_pop(s04) OVER w, 0.0) AS s04_roll_std_5,
                   avg(s05) OVER w AS s05_roll_mean_5,
                   coalesce(stddev_pop(s05) OVER w, 0.0) AS s05_roll_std_5,
                   avg(s06) OVER w AS s06_roll_mean_5,
                   coalesce(stddev_pop(s06) OVER w, 0.0) AS s06_roll_std_5,
                   avg(s07) OVER w AS s07_roll_mean_5,
                   coalesce(stddev_pop(s07) OVER w, 0.0) AS s07_roll_std_5,
                   avg(s08) OVER w AS s08_roll_mean_5,
                   coalesce(stddev_pop(s08) OVER w, 0.0) AS s08_roll_std_5,
                   avg(s09) OVER w AS s09_roll_mean_5,
                   coalesce(stddev_pop(s09) OVER w, 0.0) AS s09_roll_std_5,
                   avg(s10) OVER w AS s10_roll_mean_5,
                   coalesce(stddev_pop(s10) OVER w, 0.0) AS s10_roll_std_5,
                   avg(s11) OVER w AS s11_roll_mean_5,
                   coalesce(stddev_pop(s11) OVER w, 0.0) AS s11_roll_std_5,
                   avg(s12) OVER w AS s12_roll_mean_5,
                   coalesce(stddev_pop(s12) OVER w, 0.0) AS s12_roll_std_5,
                   avg(s13) OVER w AS s13_roll_mean_5,
                   coalesce(stddev_pop(s13) OVER w, 0.0) AS s13_roll_std_5,
                   avg(s14) OVER w AS s14_roll_mean_5,
                   coalesce(stddev_pop(s14) OVER w, 0.0) AS s14_roll_std_5,
                   avg(s15) OVER w AS s15_roll_mean_5,
                   coalesce(stddev_pop(s15) OVER w, 0.0) AS s15_roll_std_5,
                   avg(s16) OVER w AS s16_roll_mean_5,
                   coalesce(stddev_pop(s16) OVER w, 0.0) AS s16_roll_std_5,
                   avg(s17) OVER w AS s17_roll_mean_5,
                   coalesce(stddev_pop(s17) OVER w, 0.0) AS s17_roll_std_5,
                   avg(s18) OVER w AS s18_roll_mean_5,
                   coalesce(stddev_pop(s18) OVER w, 0.0) AS s18_roll_std_5,
                   avg(s19) OVER w AS s19_roll_mean_5,
                   coalesce(stddev_pop(s19) OVER w, 0.0) AS s19_roll_std_5,
                   avg(s20) OVER w AS s20_roll_mean_5,
                   coalesce(stddev_pop(s20) OVER w, 0.0) AS s20_roll_std_5,
                   avg(s21) OVER w AS s21_roll_mean_5,
                   coalesce(stddev_pop(s21) OVER w, 0.0) AS s21_roll_std_5
                  FROM scanned
                  WINDOW w AS (PARTITION BY unit ORDER BY cycle, source_file, line_no ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
        ) UNPIVOT INCLUDE NULLS (x FOR feature IN (setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_5, setting_1_roll_std_5, setting_2_roll_mean_5, setting_2_roll_std_5, setting_3_roll_mean_5, setting_3_roll_std_5, s01_roll_mean_5, s01_roll_std_5, s02_roll_mean_5, s02_roll_std_5, s03_roll_mean_5, s03_roll_std_5, s04_roll_mean_5, s04_roll_std_5, s05_roll_mean_5, s05_roll_std_5, s06_roll_mean_5, s06_roll_std_5, s07_roll_mean_5, s07_roll_std_5, s08_roll_mean_5, s08_roll_std_5, s09_roll_mean_5, s09_roll_std_5, s10_roll_mean_5, s10_roll_std_5, s11_roll_mean_5, s11_roll_std_5, s12_roll_mean_5, s12_roll_std_5, s13_roll_mean_5, s13_roll_std_5, s14_roll_mean_5, s14_roll_std_5, s15_roll_mean_5, s15_roll_std_5, s16_roll_mean_5, s16_roll_std_5, s17_roll_mean_5, s17_roll_std_5, s18_roll_mean_5, s18_roll_std_5, s19_roll_mean_5, s19_roll_std_5, s20_roll_mean_5, s20_roll_std_5, s21_roll_mean_5, s21_roll_std_5))
    ) l JOIN deployed_models m ON m.feature = l.feature AND m.model_id = 1001
    GROUP BY source_file, line_no, unit, cycle, m.intercept
)
SELECT source_file, line_no, 'FD001' AS subset, unit, cycle, intercept + s AS pred_rul FROM scored
