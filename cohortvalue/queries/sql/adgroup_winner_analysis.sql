SELECT adgroup_id, channel_group,
       actual_new / nullif(spend_new, 0) - 1 AS actual_roi,
       forecast_new / nullif(spend_new, 0) - 1 AS pred_roi_new,
       forecast_prod / nullif(spend_prod, 0) - 1 AS pred_roi_prod,
       coalesce(actual_roi > -0.75, false) AS actual_winner,
       coalesce(pred_roi_new > -0.75, false) AS pred_winner_new,
       coalesce(pred_roi_prod > -0.75, false) AS pred_winner_prod
FROM $adgroup_total_errors
