-- Per deployed model and subset: error of its predictions against the true remaining life of
-- every current training reading (predicted minus true).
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
),
scored_5 AS (
    SELECT subset, split, unit, cycle, m.model_id, m.intercept,
           sum(m.coef * (coalesce(l.x, 0.0) - m.x_mean) / m.x_std) AS s
    FROM (
        SELECT * FROM (
            SELECT subset, split, unit, cycle, setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_5, setting_1_roll_std_5, setting_2_roll_mean_5, setting_2_roll_std_5, setting_3_roll_mean_5, setting_3_roll_std_5, s01_roll_mean_5, s01_roll_std_5, s02_roll_mean_5, s02_roll_std_5, s03_roll_mean_5, s03_roll_std_5, s04_roll_mean_5, s04_roll_std_5, s05_roll_mean_5, s05_roll_std_5, s06_roll_mean_5, s06_roll_std_5, s07_roll_mean_5, s07_roll_std_5, s08_roll_mean_5, s08_roll_std_5, s09_roll_mean_5, s09_roll_std_5, s10_roll_mean_5, s10_roll_std_5, s11_roll_mean_5, s11_roll_std_5, s12_roll_mean_5, s12_roll_std_5, s13_roll_mean_5, s13_roll_std_5, s14_roll_mean_5, s14_roll_std_5, s15_roll_mean_5, s15_roll_std_5, s16_roll_mean_5, s16_roll_std_5, s17_roll_mean_5, s17_roll_std_5, s18_roll_mean_5, s18_roll_std_5, s19_roll_mean_5, s19_roll_std_5, s20_roll_mean_5, s20_roll_std_5, s21_roll_mean_5, s21_roll_std_5
            FROM (SELECT *, avg(setting_1) OVER w5 AS setting_1_roll_mean_5,
       coalesce(stddev_pop(setting_1) OVER w5, 0.0) AS setting_1_roll_std_5,
       avg(setting_2) OVER w5 AS setting_2_roll_mean_5,
       coalesce(stddev_pop(setting_2) OVER w5, 0.0) AS setting_2_roll_std_5,
       avg(setting_3) OVER w5 AS setting_3_roll_mean_5,
       coalesce(stddev_pop(setting_3) OVER w5, 0.0) AS setting_3_roll_std_5,
       avg(s01) OVER w5 AS s01_roll_mean_5,
       coalesce(stddev_pop(s01) OVER w5, 0.0) AS s01_roll_std_5,
       avg(s02) OVER w5 AS s02_roll_mean_5,
       coalesce(stddev_pop(s02) OVER w5, 0.0) AS s02_roll_std_5,
       avg(s03) OVER w5 AS s03_roll_mean_5,
       coalesce(stddev_pop(s03) OVER w5, 0.0) AS s03_roll_std_5,
       avg(s04) OVER w5 AS s04_roll_mean_5,
       coalesce(stddev_pop(s04) OVER w5, 0.0) AS s04_roll_std_5,
       avg(s05) OVER w5 AS s05_roll_mean_5,
       coalesce(stddev_pop(s05) OVER w5, 0.0) AS s05_roll_std_5,
       avg(s06) OVER w5 AS s06_roll_mean_5,
       coalesce(stddev_pop(s06) OVER w5, 0.0) AS s06_roll_std_5,
       avg(s07) OVER w5 AS s07_roll_mean_5,
       coalesce(stddev_pop(s07) OVER w5, 0.0) AS s07_roll_std_5,
       avg(s08) OVER w5 AS s08_roll_mean_5,
       coalesce(stddev_pop(s08) OVER w5, 0.0) AS s08_roll_std_5,
       avg(s09) OVER w5 AS s09_roll_mean_5,
       coalesce(stddev_pop(s09) OVER w5, 0.0) AS s09_roll_std_5,
       avg(s10) OVER w5 AS s10_roll_mean_5,
       coalesce(stddev_pop(s10) OVER w5, 0.0) AS s10_roll_std_5,
       avg(s11) OVER w5 AS s11_roll_mean_5,
       coalesce(stddev_pop(s11) OVER w5, 0.0) AS s11_roll_std_5,
       avg(s12) OVER w5 AS s12_roll_mean_5,
       coalesce(stddev_pop(s12) OVER w5, 0.0) AS s12_roll_std_5,
       avg(s13) OVER w5 AS s13_roll_mean_5,
       coalesce(stddev_pop(s13) OVER w5, 0.0) AS s13_roll_std_5,
       avg(s14) OVER w5 AS s14_roll_mean_5,
       coalesce(stddev_pop(s14) OVER w5, 0.0) AS s14_roll_std_5,
       avg(s15) OVER w5 AS s15_roll_mean_5,
       coalesce(stddev_pop(s15) OVER w5, 0.0) AS s15_roll_std_5,
       avg(s16) OVER w5 AS s16_roll_mean_5,
       coalesce(stddev_pop(s16) OVER w5, 0.0) AS s16_roll_std_5,
       avg(s17) OVER w5 AS s17_roll_mean_5,
       coalesce(stddev_pop(s17) OVER w5, 0.0) AS s17_roll_std_5,
       avg(s18) OVER w5 AS s18_roll_mean_5,
       coalesce(stddev_pop(s18) OVER w5, 0.0) AS s18_roll_std_5,
       avg(s19) OVER w5 AS s19_roll_mean_5,
       coalesce(stddev_pop(s19) OVER w5, 0.0) AS s19_roll_std_5,
       avg(s20) OVER w5 AS s20_roll_mean_5,
       coalesce(stddev_pop(s20) OVER w5, 0.0) AS s20_roll_std_5,
       avg(s21) OVER w5 AS s21_roll_mean_5,
       coalesce(stddev_pop(s21) OVER w5, 0.0) AS s21_roll_std_5
                  FROM train
                  WINDOW w5 AS (PARTITION BY subset, split, unit ORDER BY cycle ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
        ) UNPIVOT INCLUDE NULLS (x FOR feature IN (setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_5, setting_1_roll_std_5, setting_2_roll_mean_5, setting_2_roll_std_5, setting_3_roll_mean_5, setting_3_roll_std_5, s01_roll_mean_5, s01_roll_std_5, s02_roll_mean_5, s02_roll_std_5, s03_roll_mean_5, s03_roll_std_5, s04_roll_mean_5, s04_roll_std_5, s05_roll_mean_5, s05_roll_std_5, s06_roll_mean_5, s06_roll_std_5, s07_roll_mean_5, s07_roll_std_5, s08_roll_mean_5, s08_roll_std_5, s09_roll_mean_5, s09_roll_std_5, s10_roll_mean_5, s10_roll_std_5, s11_roll_mean_5, s11_roll_std_5, s12_roll_mean_5, s12_roll_std_5, s13_roll_mean_5, s13_roll_std_5, s14_roll_mean_5, s14_roll_std_5, s15_roll_mean_5, s15_roll_std_5, s16_roll_mean_5, s16_roll_std_5, s17_roll_mean_5, s17_roll_std_5, s18_roll_mean_5, s18_roll_std_5, s19_roll_mean_5, s19_roll_std_5, s20_roll_mean_5, s20_roll_std_5, s21_roll_mean_5, s21_roll_std_5))
    ) l JOIN deployed_models m ON m.feature = l.feature AND m.rolling_window = 5 AND TRUE
    GROUP BY subset, split, unit, cycle, m.model_id, m.intercept
),
scored_10 AS (
    SELECT subset, split, unit, cycle, m.model_id, m.intercept,
           sum(m.coef * (coalesce(l.x, 0.0) - m.x_mean) / m.x_std) AS s
    FROM (
        SELECT * FROM (
            SELECT subset, split, unit, cycle, setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_10, setting_1_roll_std_10, setting_2_roll_mean_10, setting_2_roll_std_10, setting_3_roll_mean_10, setting_3_roll_std_10, s01_roll_mean_10, s01_roll_std_10, s02_roll_mean_10, s02_roll_std_10, s03_roll_mean_10, s03_roll_std_10, s04_roll_mean_10, s04_roll_std_10, s05_roll_mean_10, s05_roll_std_10, s06_roll_mean_10, s06_roll_std_10, s07_roll_mean_10, s07_roll_std_10, s08_roll_mean_10, s08_roll_std_10, s09_roll_mean_10, s09_roll_std_10, s10_roll_mean_10, s10_roll_std_10, s11_roll_mean_10, s11_roll_std_10, s12_roll_mean_10, s12_roll_std_10, s13_roll_mean_10, s13_roll_std_10, s14_roll_mean_10, s14_roll_std_10, s15_roll_mean_10, s15_roll_std_10, s16_roll_mean_10, s16_roll_std_10, s17_roll_mean_10, s17_roll_std_10, s18_roll_mean_10, s18_roll_std_10, s19_roll_mean_10, s19_roll_std_10, s20_roll_mean_10, s20_roll_std_10, s21_roll_mean_10, s21_roll_std_10
            FROM (SELECT *, avg(setting_1) OVER w10 AS setting_1_roll_mean_10,
       coalesce(stddev_pop(setting_1) OVER w10, 0.0) AS setting_1_roll_std_10,
       avg(setting_2) OVER w10 AS setting_2_roll_mean_10,
       coalesce(stddev_pop(setting_2) OVER w10, 0.0) AS setting_2_roll_std_10,
       avg(setting_3) OVER w10 AS setting_3_roll_mean_10,
       coalesce(stddev_pop(setting_3) OVER w10, 0.0) AS setting_3_roll_std_10,
       avg(s01) OVER w10 AS s01_roll_mean_10,
       coalesce(stddev_pop(s01) OVER w10, 0.0) AS s01_roll_std_10,
       avg(s02) OVER w10 AS s02_roll_mean_10,
       coalesce(stddev_pop(s02) OVER w10, 0.0) AS s02_roll_std_10,
       avg(s03) OVER w10 AS s03_roll_mean_10,
       coalesce(stddev_pop(s03) OVER w10, 0.0) AS s03_roll_std_10,
       avg(s04) OVER w10 AS s04_roll_mean_10,
       coalesce(stddev_pop(s04) OVER w10, 0.0) AS s04_roll_std_10,
       avg(s05) OVER w10 AS s05_roll_mean_10,
       coalesce(stddev_pop(s05) OVER w10, 0.0) AS s05_roll_std_10,
       avg(s06) OVER w10 AS s06_roll_mean_10,
       coalesce(stddev_pop(s06) OVER w10, 0.0) AS s06_roll_std_10,
       avg(s07) OVER w10 AS s07_roll_mean_10,
       coalesce(stddev_pop(s07) OVER w10, 0.0) AS s07_roll_std_10,
       avg(s08) OVER w10 AS s08_roll_mean_10,
       coalesce(stddev_pop(s08) OVER w10, 0.0) AS s08_roll_std_10,
       avg(s09) OVER w10 AS s09_roll_mean_10,
       coalesce(stddev_pop(s09) OVER w10, 0.0) AS s09_roll_std_10,
       avg(s10) OVER w10 AS s10_roll_mean_10,
       coalesce(stddev_pop(s10) OVER w10, 0.0) AS s10_roll_std_10,
       avg(s11) OVER w10 AS s11_roll_mean_10,
       coalesce(stddev_pop(s11) OVER w10, 0.0) AS s11_roll_std_10,
       avg(s12) OVER w10 AS s12_roll_mean_10,
       coalesce(stddev_pop(s12) OVER w10, 0.0) AS s12_roll_std_10,
       avg(s13) OVER w10 AS s13_roll_mean_10,
       coalesce(stddev_pop(s13) OVER w10, 0.0) AS s13_roll_std_10,
       avg(s14) OVER w10 AS s14_roll_mean_10,
       coalesce(stddev_pop(s14) OVER w10, 0.0) AS s14_roll_std_10,
       avg(s15) OVER w10 AS s15_roll_mean_10,
       coalesce(stddev_pop(s15) OVER w10, 0.0) AS s15_roll_std_10,
       avg(s16) OVER w10 AS s16_roll_mean_10,
       coalesce(stddev_pop(s16) OVER w10, 0.0) AS s16_roll_std_10,
       avg(s17) OVER w10 AS s17_roll_mean_10,
       coalesce(stddev_pop(s17) OVER w10, 0.0) AS s17_roll_std_10,
       avg(s18) OVER w10 AS s18_roll_mean_10,
       coalesce(stddev_pop(s18) OVER w10, 0.0) AS s18_roll_std_10,
       avg(s19) OVER w10 AS s19_roll_mean_10,
       coalesce(stddev_pop(s19) OVER w10, 0.0) AS s19_roll_std_10,
       avg(s20) OVER w10 AS s20_roll_mean_10,
       coalesce(stddev_pop(s20) OVER w10, 0.0) AS s20_roll_std_10,
       avg(s21) OVER w10 AS s21_roll_mean_10,
       coalesce(stddev_pop(s21) OVER w10, 0.0) AS s21_roll_std_10
                  FROM train
                  WINDOW w10 AS (PARTITION BY subset, split, unit ORDER BY cycle ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
        ) UNPIVOT INCLUDE NULLS (x FOR feature IN (setting_1, setting_2, setting_3, s01, s02, s03, s04, s05, s06, s07, s08, s09, s10, s11, s12, s13, s14, s15, s16, s17, s18, s19, s20, s21, setting_1_roll_mean_10, setting_1_roll_std_10, setting_2_roll_mean_10, setting_2_roll_std_10, setting_3_roll_mean_10, setting_3_roll_std_10, s01_roll_mean_10, s01_roll_std_10, s02_roll_mean_10, s02_roll_std_10, s03_roll_mean_10, s03_roll_std_10, s04_roll_mean_10, s04_roll_std_10, s05_roll_mean_10, s05_roll_std_10, s06_roll_mean_10, s06_roll_std_10, s07_roll_mean_10, s07_roll_std_10, s08_roll_mean_10, s08_roll_std_10, s09_roll_mean_10, s09_roll_std_10, s10_roll_mean_10, s10_roll_std_10, s11_roll_mean_10, s11_roll_std_10, s12_roll_mean_10, s12_roll_std_10, s13_roll_mean_10, s13_roll_std_10, s14_roll_mean_10, s14_roll_std_10, s15_roll_mean_10, s15_roll_std_10, s16_roll_mean_10, s16_roll_std_10, s17_roll_mean_10, s17_roll_std_10, s18_roll_mean_10, s18_roll_std_10, s19_roll_mean_10, s19_roll_std_10, s20_roll_mean_10, s20_roll_std_10, s21_roll_mean_10, s21_roll_std_10))
    ) l JOIN deployed_models m ON m.feature = l.feature AND m.rolling_window = 10 AND TRUE
    GROUP BY subset, split, unit, cycle, m.model_id, m.intercept
)
, preds AS (
    SELECT model_id, subset, split, unit, cycle, intercept + s AS pred_rul FROM scored_5
    UNION ALL
    SELECT model_id, subset, split, unit, cycle, intercept + s AS pred_rul FROM scored_10
), labels AS (
    SELECT subset, split, unit, cycle, max(cycle) OVER (PARTITION BY subset, split, unit) - cycle AS rul FROM train
)
SELECT p.model_id, p.subset, count(*) AS readings, count(DISTINCT p.unit) AS engines,
       avg(p.pred_rul - l.rul) AS mean_error, stddev_pop(p.pred_rul - l.rul) AS error_std,
       sqrt(avg((p.pred_rul - l.rul) * (p.pred_rul - l.rul))) AS rmse, avg(abs(p.pred_rul - l.rul)) AS mae
FROM preds p JOIN labels l USING (subset, split, unit, cycle)
GROUP BY p.model_id, p.subset
