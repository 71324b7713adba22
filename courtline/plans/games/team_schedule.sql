WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games)
SELECT game_id, game_date, loaded_at,
       CASE WHEN home_team_id = 1610000000001 THEN 'home' ELSE 'away' END AS role,
       CASE WHEN home_team_id = 1610000000001 THEN visitor_team_id ELSE home_team_id END AS opponent_id,
       pts_home, pts_away, game_status_text
FROM g WHERE home_team_id = 1610000000001 OR visitor_team_id = 1610000000001
