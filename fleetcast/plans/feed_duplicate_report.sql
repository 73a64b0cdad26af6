-- Per subset and split: feed rows, distinct rows, replays, engine-cycles and corrected engine-cycles.
WITH norm AS (
    SELECT unit, cycle, subset, split, ingested_at,
           CASE WHEN isnan(COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')) THEN 'NaN'::DOUBLE
                ELSE COLUMNS('^(setting_[0-9]|s[0-9][0-9])$') + 0.0 END
    FROM cycle_readings
), versions AS (
    SELECT *, count(*) AS copies FROM norm GROUP BY ALL
), per_cycle AS (
    SELECT subset, split, unit, cycle, count(*) AS versions, sum(copies) AS rows
    FROM versions GROUP BY subset, split, unit, cycle
)
SELECT subset, split, sum(rows)::BIGINT AS feed_rows, sum(versions)::BIGINT AS distinct_rows,
       (sum(rows) - sum(versions))::BIGINT AS replays, count(*) AS engine_cycles,
       count(*) FILTER (WHERE versions > 1) AS corrected
FROM per_cycle GROUP BY subset, split
