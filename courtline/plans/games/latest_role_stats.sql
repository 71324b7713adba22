WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), e AS (SELECT game_id, loaded_at, home_team_id AS team_id, 'home' AS role, game_date, ph AS scored, pa AS allowed FROM g UNION ALL SELECT game_id, loaded_at, visitor_team_id, 'away', game_date, pa, ph FROM g)
SELECT team_id, role, count(*) AS entries, avg(scored) AS avg_scored, avg(allowed) AS avg_allowed,
       arg_max(game_id, (game_date, game_id, loaded_at)) AS last_game_id,
       arg_max(game_date, (game_date, game_id, loaded_at)) AS last_game_date
FROM e GROUP BY team_id, role
