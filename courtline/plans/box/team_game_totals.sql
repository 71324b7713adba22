WITH b AS (
  SELECT game_id, team_id, player_id, CASE WHEN isnan(pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm)) THEN NULL ELSE pts+reb+ast+stl+blk-tov-(fga-fgm)-(fta-ftm) END AS eff,
         CASE WHEN isnan(pts) THEN NULL ELSE pts END AS pts, CASE WHEN isnan(reb) THEN NULL ELSE reb END AS reb,
         CASE WHEN isnan(ast) THEN NULL ELSE ast END AS ast
  FROM game_details),
m AS (SELECT player_id, avg(eff) AS mean_eff FROM b GROUP BY player_id),
t AS (SELECT quantile_cont(mean_eff, 0.8) AS threshold FROM m WHERE mean_eff IS NOT NULL),
s AS (SELECT player_id AS star_id FROM m, t WHERE mean_eff > threshold)
SELECT game_id, team_id, avg(eff) AS team_eff, count(DISTINCT star_id) AS stars,
       coalesce(sum(pts), 0) AS total_pts, coalesce(sum(reb), 0) AS total_reb, coalesce(sum(ast), 0) AS total_ast,
       count(*) AS players
FROM b LEFT JOIN s ON b.player_id = s.star_id
GROUP BY game_id, team_id
