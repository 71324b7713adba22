WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
met AS (SELECT *, CAST(game_date_est AS DATE) AS day FROM latest
        WHERE pts_home + pts_away IS NOT NULL AND NOT isnan(pts_home + pts_away) AND home_team_id <> visitor_team_id),
sides AS (
  SELECT home_team_id AS team_id, season, day, pts_home > pts_away AS won FROM met
  UNION ALL SELECT visitor_team_id, season, day, pts_away > pts_home FROM met),
snaps AS (SELECT DISTINCT * FROM standings),
counted AS (
  SELECT s.team_id, s.standings_date, s.g, s.w, count(*) FILTER (day < CAST(standings_date AS DATE)) AS games_before,
         count(*) FILTER (won AND day < CAST(standings_date AS DATE)) AS wins_before,
         count(day) AS games_through, count(*) FILTER (won) AS wins_through
  FROM snaps s LEFT JOIN sides r
    ON r.team_id = s.team_id AND r.season = CAST(substr(season_id, 2) AS INTEGER) AND day <= CAST(standings_date AS DATE)
  GROUP BY ALL)
SELECT *, CASE WHEN (g, w) = (games_before, wins_before) AND (g, w) = (games_through, wins_through) THEN 'same'
               WHEN (g, w) = (games_before, wins_before) THEN 'no' WHEN (g, w) = (games_through, wins_through) THEN 'yes'
               ELSE 'mismatch' END AS includes_day
FROM counted
