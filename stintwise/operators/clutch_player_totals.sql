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
)
SELECT pid AS player_id, sum(seconds) / 60.0 AS MIN,
  CAST(sum(own_c) + sum(other_c) AS DOUBLE) / 2 AS POSS, CAST(sum(pf) - sum(pa) AS BIGINT) AS PM
FROM pr WHERE game_phase = 1.5 GROUP BY pid
