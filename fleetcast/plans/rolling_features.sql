-- Trailing 5-row rolling mean and population std of every channel per engine.
WITH feed AS (
    SELECT unit, cycle, CASE WHEN isnan(COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')) THEN NULL
                ELSE COLUMNS('^(setting_[0-9]|s[0-9][0-9])$') END,
           subset, split, ingested_at
    FROM cycle_readings
), latest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY subset, split, unit, cycle ORDER BY ingested_at DESC) = 1
), train AS (
    SELECT * FROM latest WHERE split = 'train'
)
SELECT subset, split, unit, cycle,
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
FROM latest
WINDOW w AS (PARTITION BY subset, split, unit ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
