WITH b AS (
  SELECT game_id, team_id, player_id, pts, reb, ast,
         nullif(pts + reb + ast + stl + blk - tov - (fga - fgm) - (fta - ftm), 'NaN'::DOUBLE) AS eff FROM game_details),
means AS (SELECT player_id, avg(eff) AS mean_eff FROM b GROUP BY player_id),
stars AS (SELECT player_id AS star FROM means WHERE mean_eff > (SELECT quantile_cont(mean_eff, 0.8) FROM means)),
totals AS (
  SELECT game_id, team_id, avg(eff) AS team_eff, count(DISTINCT star) AS stars,
         coalesce(sum(pts) FILTER (NOT isnan(pts)), 0) AS total_pts, coalesce(sum(reb) FILTER (NOT isnan(reb)), 0) AS total_reb,
         coalesce(sum(ast) FILTER (NOT isnan(ast)), 0) AS total_ast
  FROM b LEFT JOIN stars ON player_id = star GROUP BY game_id, team_id)
SELECT g.game_id, CAST(game_date_est AS DATE) AS game_date, home_team_id, visitor_team_id, loaded_at,
       h.team_eff AS team_eff_home, h.stars AS stars_home, h.total_pts AS total_pts_home, h.total_reb AS total_reb_home,
       h.total_ast AS total_ast_home, a.team_eff AS team_eff_away, a.stars AS stars_away, a.total_pts AS total_pts_away,
       a.total_reb AS total_reb_away, a.total_ast AS total_ast_away
FROM games g JOIN totals h ON h.game_id = g.game_id AND h.team_id = home_team_id
             JOIN totals a ON a.game_id = g.game_id AND a.team_id = visitor_team_id
