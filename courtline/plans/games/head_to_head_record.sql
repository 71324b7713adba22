WITH g AS (SELECT *, CAST(game_date_est AS DATE) AS game_date, CASE WHEN isnan(pts_home) THEN NULL ELSE pts_home END AS ph, CASE WHEN isnan(pts_away) THEN NULL ELSE pts_away END AS pa FROM games), lg AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM lg WHERE ph IS NOT NULL AND pa IS NOT NULL)
SELECT least(home_team_id, visitor_team_id) AS team_a, greatest(home_team_id, visitor_team_id) AS team_b,
       count(*) AS games,
       count(*) FILTER (WHERE (ph > pa AND home_team_id < visitor_team_id) OR (pa > ph AND visitor_team_id < home_team_id)) AS wins_a,
       count(*) FILTER (WHERE (ph > pa AND home_team_id > visitor_team_id) OR (pa > ph AND visitor_team_id > home_team_id)) AS wins_b
FROM cl GROUP BY ALL
