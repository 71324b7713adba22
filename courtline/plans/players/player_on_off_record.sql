WITH latest AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
met AS (SELECT * FROM latest WHERE pts_home + pts_away IS NOT NULL AND NOT isnan(pts_home + pts_away) AND home_team_id <> visitor_team_id),
results AS (
  SELECT game_id, home_team_id AS team_id, pts_home - pts_away AS margin FROM met
  UNION ALL SELECT game_id, visitor_team_id, pts_away - pts_home FROM met),
listed AS (SELECT game_id, team_id, player_id, bool_or(min IS NOT NULL) AS played FROM game_details GROUP BY ALL)
SELECT player_id, team_id, count(*) FILTER (played) AS games_on, count(*) FILTER (NOT played) AS games_off,
       avg(CAST(margin > 0 AS INTEGER)) FILTER (played) AS win_share_on,
       avg(CAST(margin > 0 AS INTEGER)) FILTER (NOT played) AS win_share_off,
       avg(margin) FILTER (played) AS margin_on, avg(margin) FILTER (NOT played) AS margin_off
FROM listed JOIN results USING (game_id, team_id) GROUP BY player_id, team_id
