WITH latest AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
met AS (
  SELECT game_id, CAST(game_date_est AS DATE) AS game_date, least(home_team_id, visitor_team_id) AS team_a,
         greatest(home_team_id, visitor_team_id) AS team_b,
         CASE WHEN NOT isnan(pts_home - pts_away) THEN sign(pts_home - pts_away) * sign(visitor_team_id - home_team_id) END AS ahead
  FROM latest WHERE home_team_id <> visitor_team_id)
SELECT game_id, game_date, team_a, team_b, count(ahead) OVER earlier AS meetings_before,
       avg(CASE WHEN ahead IS NOT NULL THEN CAST(ahead > 0 AS INTEGER) END) OVER earlier AS win_share_a,
       avg(CASE WHEN ahead IS NOT NULL THEN CAST(ahead < 0 AS INTEGER) END) OVER earlier AS win_share_b
FROM met
WINDOW earlier AS (PARTITION BY team_a, team_b ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
