SELECT damcode, horizon_h, n_test, mae_base
FROM forecast_skill_fixed SEMI JOIN upstream_gauge_features USING (damcode)
