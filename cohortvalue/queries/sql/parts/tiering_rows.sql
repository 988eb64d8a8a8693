-- The signups that count towards a place's tier.
SELECT * FROM $clean_signups
WHERE geo IS NOT NULL AND eur_proceeds_d8 < 1000
  AND signup_country NOT IN ('DE', 'AT', 'GB', 'CA', 'AU', 'IN', 'A1', 'ZZ', 'WW')
