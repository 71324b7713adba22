-- rid numbers the rows so exact repeats take the same order in both histories.
WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa, row_number() OVER () AS rid FROM games)
SELECT game_id, game_date, home_team_id, visitor_team_id, loaded_at,
       avg(home_team_wins) OVER (PARTITION BY home_team_id ORDER BY game_date, game_id, loaded_at, rid ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS win_rate_home,
       CAST(date_diff('day', lag(game_date) OVER (PARTITION BY home_team_id ORDER BY game_date, game_id, loaded_at, rid), game_date) AS INTEGER) AS rest_days_home,
       CAST(date_diff('day', lag(game_date) OVER (PARTITION BY visitor_team_id ORDER BY game_date, game_id, loaded_at, rid), game_date) AS INTEGER) AS rest_days_away,
       sum(home_team_wins) OVER (PARTITION BY home_team_id ORDER BY game_date, game_id, loaded_at, rid ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS streak_home,
       sum(home_team_wins) OVER (PARTITION BY visitor_team_id ORDER BY game_date, game_id, loaded_at, rid ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS streak_away,
       ph - pa AS point_diff_home, pa - ph AS point_diff_away
FROM g
