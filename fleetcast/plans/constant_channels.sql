-- Channels constant (std at most 1e-12, or no values) within a subset's current training readings.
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
), long AS (
    SELECT * FROM train UNPIVOT INCLUDE NULLS (v FOR channel IN (setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21))
)
SELECT subset, channel, avg(v) AS value, count(v) AS present
FROM long GROUP BY subset, channel
HAVING count(v) = 0 OR stddev_pop(v) <= 1e-12
