-- Product-limit estimate of the share of engines that survive past each cycle, per subset.
WITH lives AS (
    SELECT subset, split, unit, max(cycle) AS life FROM cycle_readings GROUP BY ALL
), failed AS (
    SELECT subset, life AS cycle, count(*) AS failures FROM lives WHERE split = 'train' GROUP BY ALL
), counted AS (
    SELECT f.subset, f.cycle, count(*) AS at_risk, any_value(f.failures) AS failures
    FROM failed f JOIN lives l ON l.subset = f.subset AND l.life >= f.cycle
    GROUP BY f.subset, f.cycle
)
SELECT subset, cycle, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY subset ORDER BY cycle) AS survival
FROM counted
