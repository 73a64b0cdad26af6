-- Logistic failure probability within 30 cycles (scale 10) of every training reading.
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
)
SELECT subset, split, unit, cycle, rul,
       1.0::DOUBLE / (1.0::DOUBLE + exp((rul - 30)::DOUBLE / 10.0::DOUBLE)) AS failure_probability_30
FROM life
