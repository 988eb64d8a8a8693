SELECT role, user_type, user_id, report_date, is_trial_subscription, eur_proceeds_d0
FROM $clean_signups
JOIN (VALUES ('inference', DATE '2025-01-01', DATE '2025-01-01'),
             ('train_d8', DATE '2024-06-27', DATE '2024-12-23'),
             ('train_d100', DATE '2024-03-27', DATE '2024-09-22')) AS roles(role, first_day, last_day)
  ON report_date BETWEEN first_day AND last_day
