-- Distinct engines and engine-cycles per subset and split of the feed.
SELECT subset, split, count(DISTINCT unit) AS engines, count(DISTINCT (unit, cycle)) AS readings
FROM cycle_readings GROUP BY subset, split
