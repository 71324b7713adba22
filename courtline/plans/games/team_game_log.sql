WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
e AS (SELECT game_id, home_team_id AS team_id, 'home' AS role, visitor_team_id AS opponent_id, game_date, ph AS scored, pa AS allowed FROM lg
      UNION ALL
      SELECT game_id, visitor_team_id, 'away', home_team_id, game_date, pa, ph FROM lg)
SELECT *, CAST(CASE WHEN scored IS NULL OR allowed IS NULL THEN NULL WHEN scored > allowed THEN 1 ELSE 0 END AS INTEGER) AS won FROM e
