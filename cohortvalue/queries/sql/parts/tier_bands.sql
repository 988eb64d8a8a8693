-- The range of mean day-8 proceeds of each tier, upper end included.
SELECT * FROM (VALUES
    (true, '-inf'::DOUBLE, 3::DOUBLE, 'us_low'), (true, 3, 5, 'us_med'), (true, 5, 6.5, 'us_mod'),
    (true, 6.5, 'inf'::DOUBLE, 'us_high'),
    (false, '-inf'::DOUBLE, 1.1, 'row_verylow'), (false, 1.1, 2.5, 'row_low'), (false, 2.5, 4, 'row_mod'),
    (false, 4, 7, 'row_high'), (false, 7, 'inf'::DOUBLE, 'row_veryhigh')
) AS bands(is_us, above, up_to, tier)
