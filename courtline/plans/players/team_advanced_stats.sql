WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1),
met AS (SELECT * FROM latest WHERE pts_home + pts_away IS NOT NULL AND NOT isnan(pts_home + pts_away) AND home_team_id <> visitor_team_id),
sides AS (
  SELECT game_id, season, home_team_id AS team_id, visitor_team_id AS opponent, pts_home AS scored, pts_away AS allowed FROM met
  UNION ALL SELECT game_id, season, visitor_team_id, home_team_id, pts_away, pts_home FROM met),
once AS (
  SELECT game_id, team_id, player_id, max(fgm) FILTER (NOT isnan(fgm)) AS fgm, max(fga) FILTER (NOT isnan(fga)) AS fga,
         max(fg3m) FILTER (NOT isnan(fg3m)) AS fg3m, max(ftm) FILTER (NOT isnan(ftm)) AS ftm, max(fta) FILTER (NOT isnan(fta)) AS fta,
         max(oreb) FILTER (NOT isnan(oreb)) AS oreb, max(dreb) FILTER (NOT isnan(dreb)) AS dreb, max(tov) FILTER (NOT isnan(tov)) AS tov
  FROM game_details GROUP BY ALL),
totals AS (
  SELECT game_id, team_id, coalesce(sum(fgm), 0) AS fgm, coalesce(sum(fga), 0) AS fga, coalesce(sum(fg3m), 0) AS fg3m,
         coalesce(sum(ftm), 0) AS ftm, coalesce(sum(fta), 0) AS fta, coalesce(sum(oreb), 0) AS oreb,
         coalesce(sum(dreb), 0) AS dreb, coalesce(sum(tov), 0) AS tov FROM once GROUP BY ALL),
sums AS (
  SELECT s.team_id, season, count(*) AS games, sum(scored) AS scored, sum(allowed) AS allowed,
         sum(t.fga + 0.44 * t.fta - t.oreb + t.tov) AS possessions, sum(o.fga + 0.44 * o.fta - o.oreb + o.tov) AS faced,
         sum(t.fgm + 0.5 * t.fg3m) AS made, sum(t.fga) AS fga, sum(t.tov) AS tov, sum(t.fta) AS fta, sum(t.oreb) AS oreb,
         sum(o.dreb) AS o_dreb, sum(t.ftm) AS ftm
  FROM sides s JOIN totals t ON t.game_id = s.game_id AND t.team_id = s.team_id
               JOIN totals o ON o.game_id = s.game_id AND o.team_id = s.opponent GROUP BY ALL)
SELECT team_id, season, games, possessions, 100 * scored / nullif(possessions, 0) AS off_rating, 100 * allowed / nullif(faced, 0) AS def_rating,
       made / nullif(fga, 0) AS efg_pct, tov / nullif(fga + 0.44 * fta + tov, 0) AS tov_pct,
       oreb / nullif(oreb + o_dreb, 0) AS oreb_pct, ftm / nullif(fga, 0) AS ft_rate
FROM sums
