WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM lg WHERE ph IS NOT NULL AND pa IS NOT NULL),
e AS (SELECT home_team_id AS team_id, season, 'home' AS role, ph AS scored, pa AS allowed FROM cl
      UNION ALL SELECT visitor_team_id, season, 'away', pa, ph FROM cl)
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE scored > allowed) AS wins,
       count(*) FILTER (WHERE scored < allowed) AS losses,
       count(*) FILTER (WHERE scored > allowed AND role = 'home') AS home_wins,
       count(*) FILTER (WHERE scored > allowed AND role = 'away') AS road_wins,
       sum(scored) AS points_for, sum(allowed) AS points_against
FROM e GROUP BY team_id, season
