-- uses: enriched
, p AS (
  SELECT e.*, 'home' AS pside,
         unnest(list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL))) AS pid
  FROM enriched e
  UNION ALL
  SELECT e.*, 'away' AS pside,
         unnest(list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL))) AS pid
  FROM enriched e
), pr AS (
  SELECT *,
    CASE WHEN pside = 'home' THEN home_count ELSE away_count END AS own_c,
    CASE WHEN pside = 'home' THEN away_count ELSE home_count END AS other_c,
    CASE WHEN pside = 'home' THEN home_delta ELSE away_delta END AS pf,
    CASE WHEN pside = 'home' THEN away_delta ELSE home_delta END AS pa,
    CASE WHEN pside = 'home' THEN home_team_id ELSE away_team_id END AS pteam
  FROM p
), oc AS (
  SELECT pid AS player_id, sum(seconds) / 60.0 AS MIN,
    CAST(sum(own_c) + sum(other_c) AS DOUBLE) / 2 AS POSS, CAST(sum(pf) - sum(pa) AS BIGINT) AS PM,
    100.0 * (CAST(sum(pf) AS DOUBLE) / nullif(sum(own_c), 0) - CAST(sum(pa) AS DOUBLE) / nullif(sum(other_c), 0)) AS NETRTG_tm_on
  FROM pr GROUP BY pid
), b AS (
  SELECT DISTINCT season_id, edition_id, game_id, player_id, team_score, opponent_score FROM boxscores
), rec AS (
  SELECT player_id, count(*) AS GAMES,
    count(*) FILTER (WHERE team_score > opponent_score) AS W,
    count(*) FILTER (WHERE team_score < opponent_score) AS L
  FROM b GROUP BY player_id
), prof AS (
  SELECT player_id, GAMES, W, L, CAST(W AS DOUBLE) / nullif(GAMES, 0) AS RECORD, MIN,
         MIN / nullif(GAMES, 0) AS MPG, POSS, PM, NETRTG_tm_on
  FROM oc JOIN rec USING (player_id)
)
SELECT player_id, GAMES, MIN, RECORD, MPG, CAST(PM AS DOUBLE) / nullif(GAMES, 0) AS PM_PER_GAME
FROM prof WHERE MIN >= 1000
