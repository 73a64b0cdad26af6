-- Engines per countdown bucket at every cycle.
WITH extract AS (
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
    ), life AS (
        SELECT *,
               (max(cycle) OVER (PARTITION BY subset, split, unit)) - cycle AS rul,
               (max(cycle) OVER (PARTITION BY subset, split, unit))
                 - (min(cycle) OVER (PARTITION BY subset, split, unit)) AS longest
        FROM train
    ), baseline AS (
        SELECT subset, split, unit, avg(COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')) AS '\1_baseline'
        FROM train WHERE cycle <= 5
        GROUP BY subset, split, unit
    ), drift AS (
        SELECT l.*,
               CASE WHEN l.longest > 0 THEN l.rul::DOUBLE / l.longest ELSE 0.0::DOUBLE END AS health_rul,
               sqrt((l.setting_1 - b.setting_1_baseline)^2 + (l.setting_2 - b.setting_2_baseline)^2
                  + (l.setting_3 - b.setting_3_baseline)^2 + (l.s01 - b.s01_baseline)^2
                  + (l.s02 - b.s02_baseline)^2 + (l.s03 - b.s03_baseline)^2 + (l.s04 - b.s04_baseline)^2
                  + (l.s05 - b.s05_baseline)^2 + (l.s06 - b.s06_baseline)^2 + (l.s07 - b.s07_baseline)^2
                  + (l.s08 - b.s08_baseline)^2 + (l.s09 - b.s09_baseline)^2 + (l.s10 - b.s10_baseline)^2
                  + (l.s11 - b.s11_baseline)^2 + (l.s12 - b.s12_baseline)^2 + (l.s13 - b.s13_baseline)^2
                  + (l.s14 - b.s14_baseline)^2 + (l.s15 - b.s15_baseline)^2 + (l.s16 - b.s16_baseline)^2
                  + (l.s17 - b.s17_baseline)^2 + (l.s18 - b.s18_baseline)^2 + (l.s19 - b.s19_baseline)^2
                  + (l.s20 - b.s20_baseline)^2 + (l.s21 - b.s21_baseline)^2) AS sensor_delta_norm
        FROM life l LEFT JOIN baseline b USING (subset, split, unit)
    ), scored AS (
        SELECT *,
               CASE WHEN max_drift > 0 THEN
                      CASE WHEN 1 - sensor_delta_norm / max_drift < 0 THEN 0.0::DOUBLE
                           WHEN 1 - sensor_delta_norm / max_drift > 1 THEN 1.0::DOUBLE
                           ELSE 1 - sensor_delta_norm / max_drift END
                    ELSE 1.0::DOUBLE END AS health_sensor
        FROM (SELECT *, max(sensor_delta_norm) OVER (PARTITION BY subset, split, unit) AS max_drift FROM drift)
    )
    SELECT subset, split, unit, cycle, rul,
           1.0::DOUBLE / (1.0::DOUBLE + exp((rul - 30)::DOUBLE / 10.0::DOUBLE)) AS failure_probability_30,
           rul AS maintenance_due_in_cycles,
           CASE WHEN rul > -1 AND rul <= 10 THEN '0-10'
                    WHEN rul > 10 AND rul <= 20 THEN '11-20'
                    WHEN rul > 20 AND rul <= 30 THEN '21-30'
                    WHEN rul > 30 AND rul <= 50 THEN '31-50'
                    WHEN rul > 50 AND rul <= 100 THEN '51-100'
                    WHEN rul > 100 AND rul <= 10000 THEN '100+' END AS maintenance_bucket,
           CASE WHEN rul <= 30 THEN 'Due <=30' ELSE 'Not due' END AS maintenance_flag,
           (health_rul + health_sensor) / 2 AS component_health_score,
           health_rul, health_sensor, sensor_delta_norm,
           COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')
    FROM scored
)
SELECT cycle, maintenance_bucket, CASE maintenance_bucket WHEN '0-10' THEN 1 WHEN '11-20' THEN 2 WHEN '21-30' THEN 3
            WHEN '31-50' THEN 4 WHEN '51-100' THEN 5 WHEN '100+' THEN 6 END::INTEGER AS bucket_ordinal,
       count(DISTINCT (subset, unit)) AS engines
FROM extract
GROUP BY cycle, maintenance_bucket
