WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM lg WHERE ph IS NOT NULL AND pa IS NOT NULL),
p AS (SELECT CASE WHEN ph > pa THEN 1 ELSE 0 END AS y, 1 AS p FROM cl),
cls AS (SELECT y AS c FROM p UNION SELECT p FROM p),
per AS (SELECT c, count(*) FILTER (WHERE y = c) AS support, count(*) FILTER (WHERE p.p = c) AS predicted,
               count(*) FILTER (WHERE y = c AND p.p = c) AS tp
        FROM cls, p GROUP BY c),
m AS (SELECT CAST(c AS VARCHAR) AS row_name, tp,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT sum(support) AS total, sum(tp) AS correct FROM f)
SELECT row_name, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / total, total FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM tot) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT total FROM tot) FROM f
