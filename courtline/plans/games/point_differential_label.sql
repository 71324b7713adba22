WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games)
SELECT game_id, loaded_at, ph - pa AS point_diff_home, pa - ph AS point_diff_away,
       CAST(CASE WHEN ph > pa THEN 1 ELSE 0 END AS INTEGER) AS label
FROM g
