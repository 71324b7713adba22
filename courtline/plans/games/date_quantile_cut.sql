WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games)
SELECT count(*) AS n, make_timestamp(CAST(floor(quantile_cont(CAST(epoch_us(CAST(game_date AS TIMESTAMP)) AS DOUBLE), 0.8)) AS BIGINT)) AS cut
FROM g
