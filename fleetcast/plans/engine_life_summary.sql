-- Per engine: cycle range, distinct cycles, gaps, baseline presence, feed rows and arrivals.
SELECT subset, split, unit, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       count(DISTINCT cycle) AS cycles,
       max(cycle) - min(cycle) + 1 - count(DISTINCT cycle) AS missing_cycles,
       min(cycle) <= 5 AS has_baseline, count(*) AS feed_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM cycle_readings GROUP BY subset, split, unit
