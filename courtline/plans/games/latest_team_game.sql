WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games),
e AS (SELECT home_team_id AS team_id, game_id, game_date, loaded_at, 'home' AS role, visitor_team_id AS opponent_id, ph AS pts_for, pa AS pts_against FROM g
      UNION ALL SELECT visitor_team_id, game_id, game_date, loaded_at, 'away', home_team_id, pa, ph FROM g)
SELECT team_id, game_id, game_date, loaded_at, role, opponent_id, pts_for, pts_against FROM e
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC, loaded_at DESC) = 1
