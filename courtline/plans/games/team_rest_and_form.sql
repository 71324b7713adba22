WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM lg WHERE ph IS NOT NULL AND pa IS NOT NULL), src AS (SELECT * FROM cl), t AS (SELECT game_id, home_team_id AS team_id, game_date, 'home' AS role, ph AS scored, pa AS allowed FROM src UNION ALL SELECT game_id, visitor_team_id, game_date, 'away', pa, ph FROM src),
w AS (SELECT *, CASE WHEN scored > allowed THEN 1 ELSE 0 END AS won, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS rn FROM t)
SELECT game_id, team_id, game_date,
       CAST(date_diff('day', lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date, game_id), game_date) AS INTEGER) AS rest_days,
       avg(won) OVER (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS win_rate_prior,
       CAST(rn - 1 - coalesce(max(CASE WHEN won = 0 THEN rn END) OVER (PARTITION BY team_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS win_streak_before
FROM w
