-- Countdown bucket and due flag of every training reading.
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
SELECT subset, split, unit, cycle, rul AS maintenance_due_in_cycles,
       CASE WHEN rul > -1 AND rul <= 10 THEN '0-10'
                WHEN rul > 10 AND rul <= 20 THEN '11-20'
                WHEN rul > 20 AND rul <= 30 THEN '21-30'
                WHEN rul > 30 AND rul <= 50 THEN '31-50'
                WHEN rul > 50 AND rul <= 100 THEN '51-100'
                WHEN rul > 100 AND rul <= 10000 THEN '100+' END AS maintenance_bucket,
       CASE WHEN rul <= 30 THEN 'Due <=30' ELSE 'Not due' END AS maintenance_flag
FROM life
