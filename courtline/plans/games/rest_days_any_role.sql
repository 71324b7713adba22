WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1), src AS (SELECT * FROM lg WHERE game_status_text <> 'PPD'), t AS (SELECT game_id, home_team_id AS team_id, game_date, 'home' AS role, ph AS scored, pa AS allowed FROM src UNION ALL SELECT game_id, visitor_team_id, game_date, 'away', pa, ph FROM src)
SELECT game_id, team_id, game_date, role, CAST(date_diff('day', lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date, game_id), game_date) AS INTEGER) AS rest_days
FROM t
