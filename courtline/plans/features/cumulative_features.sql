WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, nullif(pts_home, 'NaN'::DOUBLE) AS h, nullif(pts_away, 'NaN'::DOUBLE) AS a FROM games),
home AS (
  SELECT home_team_id, game_date, avg(h) OVER w AS avg_scored, avg(a) OVER w AS avg_allowed
  FROM g WINDOW w AS (PARTITION BY home_team_id ORDER BY game_date, game_id, loaded_at ROWS UNBOUNDED PRECEDING)),
away AS (
  SELECT visitor_team_id, game_date, avg(a) OVER w AS avg_scored_away, avg(h) OVER w AS avg_allowed_away
  FROM g WINDOW w AS (PARTITION BY visitor_team_id ORDER BY game_date, game_id, loaded_at ROWS UNBOUNDED PRECEDING))
SELECT game_id, game_date, home_team_id, visitor_team_id, avg_scored, avg_allowed, avg_scored_away, avg_allowed_away,
       CAST(coalesce(h > a, false) AS INTEGER) AS label
FROM g JOIN home USING (home_team_id, game_date) JOIN away USING (visitor_team_id, game_date)
WHERE avg_scored + avg_allowed + avg_scored_away + avg_allowed_away IS NOT NULL
