WITH delays AS $purchase_delays,
points AS (
    SELECT min(delay) AS low, max(delay) - min(delay) AS span, stddev_samp(delay) * count(*) ** -0.2 AS bandwidth,
           unnest(range(200))::INT AS point
    FROM delays HAVING span > 0
)
SELECT point, low + span * point / 199 AS days, bandwidth,
       avg(exp(-(((low + span * point / 199 - delay) / bandwidth) ** 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density
FROM points, delays
GROUP BY ALL
