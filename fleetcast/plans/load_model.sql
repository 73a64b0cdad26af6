-- Deployed model 1001 in feature order.
SELECT position, feature, coef, x_mean, x_std, intercept, l2, rolling_window
FROM deployed_models WHERE model_id = 1001
ORDER BY position
