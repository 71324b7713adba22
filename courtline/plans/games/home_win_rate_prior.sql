WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games)
SELECT game_id, loaded_at, home_team_id, game_date,
       avg(home_team_wins) OVER (PARTITION BY home_team_id ORDER BY game_date, game_id, loaded_at ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS win_rate_home
FROM g
