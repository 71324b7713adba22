WITH named AS (SELECT lower(nickname) AS name, min(team_id) AS team_id FROM teams WHERE nickname IS NOT NULL GROUP BY 1)
SELECT request_id, home_name, away_name, h.team_id AS home_team_id, a.team_id AS away_team_id,
       CASE WHEN h.team_id IS NULL OR a.team_id IS NULL THEN 'unknown_team' ELSE 'ok' END AS status
FROM matchup_requests LEFT JOIN named h ON lower(home_name) = h.name LEFT JOIN named a ON lower(away_name) = a.name
