WITH t AS (SELECT game_id, team_id, player_id, min, regexp_replace(min, '^\s+|\s+$', '', 'g') AS m FROM game_details),
f AS (SELECT *,
        CASE WHEN min IS NULL THEN 'missing'
             WHEN regexp_full_match(m, '[0-9]+:[0-9]{2}') AND TRY_CAST(regexp_extract(m, ':([0-9]{2})$', 1) AS INT) < 60 THEN 'mm_ss'
             WHEN regexp_full_match(m, '[0-9]+') THEN 'mm'
             WHEN regexp_full_match(m, '[0-9]+\.0+:[0-9]{2}') AND TRY_CAST(regexp_extract(m, ':([0-9]{2})$', 1) AS INT) < 60 THEN 'mm_frac_ss'
             ELSE 'bad' END AS format
      FROM t)
SELECT game_id, team_id, player_id, min,
       CAST(CASE WHEN format IN ('mm_ss', 'mm_frac_ss')
                 THEN 60 * TRY_CAST(regexp_extract(m, '^([0-9]+)', 1) AS BIGINT) + TRY_CAST(regexp_extract(m, ':([0-9]{2})$', 1) AS BIGINT)
                 WHEN format = 'mm' THEN 60 * TRY_CAST(m AS BIGINT) END AS INTEGER) AS seconds,
       format
FROM f
