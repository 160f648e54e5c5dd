-- uses: enriched
, k AS (
  SELECT list_sort(list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL))) AS home,
         list_sort(list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL))) AS away,
         home_count, away_count, home_delta, away_delta
  FROM enriched
), s AS (
  SELECT home, away,
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS home_possessions,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS away_possessions,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS home_points,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS away_points
  FROM k GROUP BY home, away
)
SELECT home, away, home_possessions, away_possessions,
  CAST((home_possessions + away_possessions) AS DOUBLE) / 2 AS possessions,
  home_points, away_points,
  100.0 * (CAST(home_points AS DOUBLE) / nullif(home_possessions, 0)
           - CAST(away_points AS DOUBLE) / nullif(away_possessions, 0)) AS net_rating
FROM s
