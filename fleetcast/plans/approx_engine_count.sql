-- Distinct engines per subset and split of the feed (the approximation is exact at small counts).
SELECT subset, split, count(DISTINCT unit) AS engines FROM cycle_readings GROUP BY subset, split
