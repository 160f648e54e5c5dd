-- uses: enriched
, s AS (
  SELECT game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5,
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS hp,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS ap,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS hpts,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS apts
  FROM enriched
  GROUP BY game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5
), o AS (
  SELECT *, 'home' AS team, hp AS possessions, 100.0 * CAST(hpts AS DOUBLE) / nullif(hp, 0) AS label FROM s
  UNION ALL
  SELECT *, 'away' AS team, ap AS possessions, 100.0 * CAST(apts AS DOUBLE) / nullif(ap, 0) AS label FROM s
), k AS (
  SELECT *, possessions * game_type * game_phase AS weight,
    list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL)) AS home,
    list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL)) AS away
  FROM o WHERE possessions >= 1 AND label IS NOT NULL
)
SELECT game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5, team, unnest(home) AS player_id,
       CASE WHEN team = 'home' THEN 'offense' ELSE 'defense' END AS side,
       CASE WHEN team = 'home' THEN 1.0 ELSE -1.0 END::DOUBLE AS value, label, CAST(weight AS DOUBLE) AS weight
FROM k
UNION ALL
SELECT game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5, team, unnest(away) AS player_id,
       CASE WHEN team = 'away' THEN 'offense' ELSE 'defense' END AS side,
       CASE WHEN team = 'away' THEN 1.0 ELSE -1.0 END::DOUBLE AS value, label, CAST(weight AS DOUBLE) AS weight
FROM k
