-- uses: enriched
, s AS (
  SELECT game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5,
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS home_possessions,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS away_possessions,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS home_points,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS away_points
  FROM enriched
  GROUP BY game_type, game_phase, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5
)
SELECT *,
  100.0 * CAST(home_points AS DOUBLE) / nullif(home_possessions, 0) AS home_offrtg,
  100.0 * CAST(away_points AS DOUBLE) / nullif(away_possessions, 0) AS away_offrtg
FROM s
