-- Mean and guarded population std of the 72 zero-filled model features of FD001's training frame.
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
), frame AS (
    SELECT *, (max(cycle) OVER (PARTITION BY subset, split, unit)) - cycle AS rul,
           avg(setting_1) OVER w AS setting_1_roll_mean_5,
       coalesce(stddev_pop(setting_1) OVER w, 0.0) AS setting_1_roll_std_5,
       avg(setting_2) OVER w AS setting_2_roll_mean_5,
       coalesce(stddev_pop(setting_2) OVER w, 0.0) AS setting_2_roll_std_5,
       avg(setting_3) OVER w AS setting_3_roll_mean_5,
       coalesce(stddev_pop(setting_3) OVER w, 0.0) AS setting_3_roll_std_5,
       avg(s01) OVER w AS s01_roll_mean_5,
       coalesce(stddev_pop(s01) OVER w, 0.0) AS s01_roll_std_5,
       avg(s02) OVER w AS s02_roll_mean_5,
       coalesce(stddev_pop(s02) OVER w, 0.0) AS s02_roll_std_5,
       avg(s03) OVER w AS s03_roll_mean_5,
       coalesce(stddev_pop(s03) OVER w, 0.0) AS s03_roll_std_5,
       avg(s04) OVER w AS s04_roll_mean_5,
       coalesce(stddev_pop(s04) OVER w, 0.0) AS s04_roll_std_5,
       avg(s05) OVER w AS s05_roll_mean_5,
       coalesce(stddev_pop(s05) OVER w, 0.0) AS s05_roll_std_5,
       avg(s06) OVER w AS s06_roll_mean_5,
       coalesce(stddev_pop(s06) OVER w, 0.0) AS s06_roll_std_5,
       avg(s07) OVER w AS s07_roll_mean_5,
       coalesce(stddev_pop(s07) OVER w, 0.0) AS s07_roll_std_5,
       avg(s08) OVER w AS s08_roll_mean_5,
       coalesce(stddev_pop(s08) OVER w, 0.0) AS s08_roll_std_5,
       avg(s09) OVER w AS s09_roll_mean_5,
       coalesce(stddev_pop(s09) OVER w, 0.0) AS s09_roll_std_5,
       avg(s10) OVER w AS s10_roll_mean_5,
       coalesce(stddev_pop(s10) OVER w, 0.0) AS s10_roll_std_5,
       avg(s11) OVER w AS s11_roll_mean_5,
       coalesce(stddev_pop(s11) OVER w, 0.0) AS s11_roll_std_5,
       avg(s12) OVER w AS s12_roll_mean_5,
       coalesce(stddev_pop(s12) OVER w, 0.0) AS s12_roll_std_5,
       avg(s13) OVER w AS s13_roll_mean_5,
       coalesce(stddev_pop(s13) OVER w, 0.0) AS s13_roll_std_5,
       avg(s14) OVER w AS s14_roll_mean_5,
       coalesce(stddev_pop(s14) OVER w, 0.0) AS s14_roll_std_5,
       avg(s15) OVER w AS s15_roll_mean_5,
       coalesce(stddev_pop(s15) OVER w, 0.0) AS s15_roll_std_5,
       avg(s16) OVER w AS s16_roll_mean_5,
       coalesce(stddev_pop(s16) OVER w, 0.0) AS s16_roll_std_5,
       avg(s17) OVER w AS s17_roll_mean_5,
       coalesce(stddev_pop(s17) OVER w, 0.0) AS s17_roll_std_5,
       avg(s18) OVER w AS s18_roll_mean_5,
       coalesce(stddev_pop(s18) OVER w, 0.0) AS s18_roll_std_5,
       avg(s19) OVER w AS s19_roll_mean_5,
       coalesce(stddev_pop(s19) OVER w, 0.0) AS s19_roll_std_5,
       avg(s20) OVER w AS s20_roll_mean_5,
       coalesce(stddev_pop(s20) OVER w, 0.0) AS s20_roll_std_5,
       avg(s21) OVER w AS s21_roll_mean_5,
       coalesce(stddev_pop(s21) OVER w, 0.0) AS s21_roll_std_5
    FROM train WHERE subset = 'FD001'
    WINDOW w AS (PARTITION BY subset, split, unit ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), filled AS (
    SELECT coalesce(setting_1, 0.0) AS setting_1,
           coalesce(setting_2, 0.0) AS setting_2,
           coalesce(setting_3, 0.0) AS setting_3,
           coalesce(s01, 0.0) AS s01,
           coalesce(s02, 0.0) AS s02,
           coalesce(s03, 0.0) AS s03,
           coalesce(s04, 0.0) AS s04,
           coalesce(s05, 0.0) AS s05,
           coalesce(s06, 0.0) AS s06,
           coalesce(s07, 0.0) AS s07,
           coalesce(s08, 0.0) AS s08,
           coalesce(s09, 0.0) AS s09,
           coalesce(s10, 0.0) AS s10,
           coalesce(s11, 0.0) AS s11,
           coalesce(s12, 0.0) AS s12,
           coalesce(s13, 0.0) AS s13,
           coalesce(s14, 0.0) AS s14,
           coalesce(s15, 0.0) AS s15,
           coalesce(s16, 0.0) AS s16,
           coalesce(s17, 0.0) AS s17,
           coalesce(s18, 0.0) AS s18,
           coalesce(s19, 0.0) AS s19,
           coalesce(s20, 0.0) AS s20,
           coalesce(s21, 0.0) AS s21,
           coalesce(setting_1_roll_mean_5, 0.0) AS setting_1_roll_mean_5,
           coalesce(setting_1_roll_std_5, 0.0) AS setting_1_roll_std_5,
           coalesce(setting_2_roll_mean_5, 0.0) AS setting_2_roll_mean_5,
           coalesce(setting_2_roll_std_5, 0.0) AS setting_2_roll_std_5,
           coalesce(setting_3_roll_mean_5, 0.0) AS setting_3_roll_mean_5,
           coalesce(setting_3_roll_std_5, 0.0) AS setting_3_roll_std_5,
           coalesce(s01_roll_mean_5, 0.0) AS s01_roll_mean_5,
           coalesce(s01_roll_std_5, 0.0) AS s01_roll_std_5,
           coalesce(s02_roll_mean_5, 0.0) AS s02_roll_mean_5,
           coalesce(s02_roll_std_5, 0.0) AS s02_roll_std_5,
           coalesce(s03_roll_mean_5, 0.0) AS s03_roll_mean_5,
           coalesce(s03_roll_std_5, 0.0) AS s03_roll_std_5,
           coalesce(s04_roll_mean_5, 0.0) AS s04_roll_mean_5,
           coalesce(s04_roll_std_5, 0.0) AS s04_roll_std_5,
           coalesce(s05_roll_mean_5, 0.0) AS s05_roll_mean_5,
           coalesce(s05_roll_std_5, 0.0) AS s05_roll_std_5,
           coalesce(s06_roll_mean_5, 0.0) AS s06_roll_mean_5,
           coalesce(s06_roll_std_5, 0.0) AS s06_roll_std_5,
           coalesce(s07_roll_mean_5, 0.0) AS s07_roll_mean_5,
           coalesce(s07_roll_std_5, 0.0) AS s07_roll_std_5,
           coalesce(s08_roll_mean_5, 0.0) AS s08_roll_mean_5,
           coalesce(s08_roll_std_5, 0.0) AS s08_roll_std_5,
           coalesce(s09_roll_mean_5, 0.0) AS s09_roll_mean_5,
           coalesce(s09_roll_std_5, 0.0) AS s09_roll_std_5,
           coalesce(s10_roll_mean_5, 0.0) AS s10_roll_mean_5,
           coalesce(s10_roll_std_5, 0.0) AS s10_roll_std_5,
           coalesce(s11_roll_mean_5, 0.0) AS s11_roll_mean_5,
           coalesce(s11_roll_std_5, 0.0) AS s11_roll_std_5,
           coalesce(s12_roll_mean_5, 0.0) AS s12_roll_mean_5,
           coalesce(s12_roll_std_5, 0.0) AS s12_roll_std_5,
           coalesce(s13_roll_mean_5, 0.0) AS s13_roll_mean_5,
           coalesce(s13_roll_std_5, 0.0) AS s13_roll_std_5,
           coalesce(s14_roll_mean_5, 0.0) AS s14_roll_mean_5,
           coalesce(s14_roll_std_5, 0.0) AS s14_roll_std_5,
           coalesce(s15_roll_mean_5, 0.0) AS s15_roll_mean_5,
           coalesce(s15_roll_std_5, 0.0) AS s15_roll_std_5,
           coalesce(s16_roll_mean_5, 0.0) AS s16_roll_mean_5,
           coalesce(s16_roll_std_5, 0.0) AS s16_roll_std_5,
           coalesce(s17_roll_mean_5, 0.0) AS s17_roll_mean_5,
           coalesce(s17_roll_std_5, 0.0) AS s17_roll_std_5,
           coalesce(s18_roll_mean_5, 0.0) AS s18_roll_mean_5,
           coalesce(s18_roll_std_5, 0.0) AS s18_roll_std_5,
           coalesce(s19_roll_mean_5, 0.0) AS s19_roll_mean_5,
           coalesce(s19_roll_std_5, 0.0) AS s19_roll_std_5,
           coalesce(s20_roll_mean_5, 0.0) AS s20_roll_mean_5,
           coalesce(s20_roll_std_5, 0.0) AS s20_roll_std_5,
           coalesce(s21_roll_mean_5, 0.0) AS s21_roll_mean_5,
           coalesce(s21_roll_std_5, 0.0) AS s21_roll_std_5
    FROM frame
), long AS (
    UNPIVOT filled ON COLUMNS(*) INTO NAME feature VALUE x
), names(position, feature) AS (
    VALUES (0, 'setting_1'),
        (1, 'setting_2'),
        (2, 'setting_3'),
        (3, 's01'),
        (4, 's02'),
        (5, 's03'),
        (6, 's04'),
        (7, 's05'),
        (8, 's06'),
        (9, 's07'),
        (10, 's08'),
        (11, 's09'),
        (12, 's10'),
        (13, 's11'),
        (14, 's12'),
        (15, 's13'),
        (16, 's14'),
        (17, 's15'),
        (18, 's16'),
        (19, 's17'),
        (20, 's18'),
        (21, 's19'),
        (22, 's20'),
        (23, 's21'),
        (24, 'setting_1_roll_mean_5'),
        (25, 'setting_1_roll_std_5'),
        (26, 'setting_2_roll_mean_5'),
        (27, 'setting_2_roll_std_5'),
        (28, 'setting_3_roll_mean_5'),
        (29, 'setting_3_roll_std_5'),
        (30, 's01_roll_mean_5'),
        (31, 's01_roll_std_5'),
        (32, 's02_roll_mean_5'),
        (33, 's02_roll_std_5'),
        (34, 's03_roll_mean_5'),
        (35, 's03_roll_std_5'),
        (36, 's04_roll_mean_5'),
        (37, 's04_roll_std_5'),
        (38, 's05_roll_mean_5'),
        (39, 's05_roll_std_5'),
        (40, 's06_roll_mean_5'),
        (41, 's06_roll_std_5'),
        (42, 's07_roll_mean_5'),
        (43, 's07_roll_std_5'),
        (44, 's08_roll_mean_5'),
        (45, 's08_roll_std_5'),
        (46, 's09_roll_mean_5'),
        (47, 's09_roll_std_5'),
        (48, 's10_roll_mean_5'),
        (49, 's10_roll_std_5'),
        (50, 's11_roll_mean_5'),
        (51, 's11_roll_std_5'),
        (52, 's12_roll_mean_5'),
        (53, 's12_roll_std_5'),
        (54, 's13_roll_mean_5'),
        (55, 's13_roll_std_5'),
        (56, 's14_roll_mean_5'),
        (57, 's14_roll_std_5'),
        (58, 's15_roll_mean_5'),
        (59, 's15_roll_std_5'),
        (60, 's16_roll_mean_5'),
        (61, 's16_roll_std_5'),
        (62, 's17_roll_mean_5'),
        (63, 's17_roll_std_5'),
        (64, 's18_roll_mean_5'),
        (65, 's18_roll_std_5'),
        (66, 's19_roll_mean_5'),
        (67, 's19_roll_std_5'),
        (68, 's20_roll_mean_5'),
        (69, 's20_roll_std_5'),
        (70, 's21_roll_mean_5'),
        (71, 's21_roll_std_5')
)
SELECT n.position::INTEGER AS position, n.feature, avg(l.x) AS x_mean,
       CASE WHEN stddev_pop(l.x) > 1e-12 THEN stddev_pop(l.x) ELSE 1.0 END AS x_std
FROM names n JOIN long l USING (feature)
GROUP BY n.position, n.feature
