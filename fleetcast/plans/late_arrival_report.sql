-- Per engine: cycles first arriving after a higher cycle, and the worst delay in seconds.
WITH arrivals AS (
    SELECT subset, split, unit, cycle, min(ingested_at) AS arrival
    FROM cycle_readings GROUP BY subset, split, unit, cycle
), later AS (
    SELECT *, min(arrival) OVER (PARTITION BY subset, split, unit ORDER BY cycle DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM arrivals
)
SELECT subset, split, unit, count(*) AS cycles,
       count(*) FILTER (WHERE later_min < arrival) AS late_cycles,
       max((epoch_us(arrival) - epoch_us(later_min)) / 1e6) FILTER (WHERE later_min < arrival) AS max_delay_seconds
FROM later GROUP BY subset, split, unit
