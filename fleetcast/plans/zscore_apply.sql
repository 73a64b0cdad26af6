-- Current training readings standardised with per-subset statistics fitted on them.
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
), stats AS (
    SELECT subset, avg(COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')) AS '\1_m', stddev_pop(COLUMNS('^(setting_[0-9]|s[0-9][0-9])$')) AS '\1_s'
    FROM train GROUP BY subset
)
SELECT r.subset, r.split, r.unit, r.cycle,
       (r.setting_1 - s.setting_1_m) / CASE WHEN abs(s.setting_1_s) > 1e-12 THEN s.setting_1_s ELSE 1.0 END AS setting_1,
       (r.setting_2 - s.setting_2_m) / CASE WHEN abs(s.setting_2_s) > 1e-12 THEN s.setting_2_s ELSE 1.0 END AS setting_2,
       (r.setting_3 - s.setting_3_m) / CASE WHEN abs(s.setting_3_s) > 1e-12 THEN s.setting_3_s ELSE 1.0 END AS setting_3,
       (r.s01 - s.s01_m) / CASE WHEN abs(s.s01_s) > 1e-12 THEN s.s01_s ELSE 1.0 END AS s01,
       (r.s02 - s.s02_m) / CASE WHEN abs(s.s02_s) > 1e-12 THEN s.s02_s ELSE 1.0 END AS s02,
       (r.s03 - s.s03_m) / CASE WHEN abs(s.s03_s) > 1e-12 THEN s.s03_s ELSE 1.0 END AS s03,
       (r.s04 - s.s04_m) / CASE WHEN abs(s.s04_s) > 1e-12 THEN s.s04_s ELSE 1.0 END AS s04,
       (r.s05 - s.s05_m) / CASE WHEN abs(s.s05_s) > 1e-12 THEN s.s05_s ELSE 1.0 END AS s05,
       (r.s06 - s.s06_m) / CASE WHEN abs(s.s06_s) > 1e-12 THEN s.s06_s ELSE 1.0 END AS s06,
       (r.s07 - s.s07_m) / CASE WHEN abs(s.s07_s) > 1e-12 THEN s.s07_s ELSE 1.0 END AS s07,
       (r.s08 - s.s08_m) / CASE WHEN abs(s.s08_s) > 1e-12 THEN s.s08_s ELSE 1.0 END AS s08,
       (r.s09 - s.s09_m) / CASE WHEN abs(s.s09_s) > 1e-12 THEN s.s09_s ELSE 1.0 END AS s09,
       (r.s10 - s.s10_m) / CASE WHEN abs(s.s10_s) > 1e-12 THEN s.s10_s ELSE 1.0 END AS s10,
       (r.s11 - s.s11_m) / CASE WHEN abs(s.s11_s) > 1e-12 THEN s.s11_s ELSE 1.0 END AS s11,
       (r.s12 - s.s12_m) / CASE WHEN abs(s.s12_s) > 1e-12 THEN s.s12_s ELSE 1.0 END AS s12,
       (r.s13 - s.s13_m) / CASE WHEN abs(s.s13_s) > 1e-12 THEN s.s13_s ELSE 1.0 END AS s13,
       (r.s14 - s.s14_m) / CASE WHEN abs(s.s14_s) > 1e-12 THEN s.s14_s ELSE 1.0 END AS s14,
       (r.s15 - s.s15_m) / CASE WHEN abs(s.s15_s) > 1e-12 THEN s.s15_s ELSE 1.0 END AS s15,
       (r.s16 - s.s16_m) / CASE WHEN abs(s.s16_s) > 1e-12 THEN s.s16_s ELSE 1.0 END AS s16,
       (r.s17 - s.s17_m) / CASE WHEN abs(s.s17_s) > 1e-12 THEN s.s17_s ELSE 1.0 END AS s17,
       (r.s18 - s.s18_m) / CASE WHEN abs(s.s18_s) > 1e-12 THEN s.s18_s ELSE 1.0 END AS s18,
       (r.s19 - s.s19_m) / CASE WHEN abs(s.s19_s) > 1e-12 THEN s.s19_s ELSE 1.0 END AS s19,
       (r.s20 - s.s20_m) / CASE WHEN abs(s.s20_s) > 1e-12 THEN s.s20_s ELSE 1.0 END AS s20,
       (r.s21 - s.s21_m) / CASE WHEN abs(s.s21_s) > 1e-12 THEN s.s21_s ELSE 1.0 END AS s21
FROM train r JOIN stats s USING (subset)
