WITH calls AS (
    SELECT grain, unnest(['new', 'production']) AS model, actual_winner,
           unnest([pred_winner_new, pred_winner_prod]) AS predicted_winner
    FROM $verdicts
), combinations AS (
    SELECT * FROM unnest(['daily', 'adgroup']) g(grain), unnest(['new', 'production']) m(model),
                  unnest([true, false]) a(actual_winner), unnest([true, false]) p(predicted_winner)
)
SELECT combinations.*, count(calls.grain) AS n_rows
FROM combinations LEFT JOIN calls USING (grain, model, actual_winner, predicted_winner)
GROUP BY ALL
