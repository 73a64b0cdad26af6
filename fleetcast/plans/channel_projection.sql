-- Engine, cycle and the 24 raw channels of every current reading.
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
SELECT subset, split, unit, cycle, COLUMNS('^(setting_[0-9]|s[0-9][0-9])$') FROM latest
