WITH classes AS (
    SELECT grain, model, if(wins, 'winner', 'loser') AS label,
           sum(n_rows) FILTER (actual_winner = wins AND predicted_winner = wins) AS hits,
           sum(n_rows) FILTER (actual_winner = wins)::BIGINT AS n,
           coalesce(hits / nullif(sum(n_rows) FILTER (predicted_winner = wins), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(sum(n_rows) FILTER (actual_winner = predicted_winner) / nullif(sum(n_rows), 0), 0) AS accuracy
    FROM (SELECT *, unnest([true, false]) AS wins FROM $winner_confusion_matrix)
    GROUP BY grain, model, wins
)
SELECT grain, model, label, p AS precision, r AS recall, f AS f1, n AS support, accuracy FROM classes
UNION ALL
SELECT grain, model, 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, accuracy FROM classes GROUP BY ALL
UNION ALL
SELECT grain, model, 'weighted_avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
       sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT, accuracy
FROM classes GROUP BY ALL
