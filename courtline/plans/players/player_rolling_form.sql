WITH dates AS (SELECT game_id, arg_max(CAST(game_date_est AS DATE), loaded_at) AS game_date FROM games GROUP BY game_id),
listed AS (
  SELECT b.game_id, player_id, any_value(game_date) AS game_date, max(CASE WHEN min IS NOT NULL THEN 1 ELSE 0 END) AS played,
         max(pts) FILTER (NOT isnan(pts)) AS pts, max(reb) FILTER (NOT isnan(reb)) AS reb, max(ast) FILTER (NOT isnan(ast)) AS ast
  FROM game_details b JOIN dates d ON b.game_id = d.game_id GROUP BY b.game_id, player_id),
counted AS (
  SELECT *, coalesce(sum(played) OVER (PARTITION BY player_id ORDER BY game_date, game_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM listed)
SELECT a.game_id, a.player_id, any_value(a.game_date) AS game_date, CAST(least(any_value(a.before), 5) AS INTEGER) AS games_before,
       avg(p.pts) AS pts_form, avg(p.reb) AS reb_form, avg(p.ast) AS ast_form
FROM counted a LEFT JOIN counted p
  ON p.player_id = a.player_id AND p.played = 1 AND p.before BETWEEN a.before - 5 AND a.before - 1
GROUP BY a.game_id, a.player_id
