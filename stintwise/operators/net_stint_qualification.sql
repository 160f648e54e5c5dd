-- uses: enriched
, s AS (
  SELECT
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS hp,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS ap,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS hpts,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS apts
  FROM enriched
  GROUP BY h1, h2, h3, h4, h5, a1, a2, a3, a4, a5
), r AS (
  SELECT hp, ap, CAST(hp + ap AS DOUBLE) / 2 AS possessions,
    100.0 * (CAST(hpts AS DOUBLE) / nullif(hp, 0) - CAST(apts AS DOUBLE) / nullif(ap, 0)) AS net_rating
  FROM s
)
SELECT CASE WHEN possessions IS NULL OR possessions < 2 THEN 'low_possessions'
            WHEN net_rating IS NULL THEN 'no_rating'
            WHEN hp < 0 OR ap < 0 THEN 'negative_count'
            ELSE 'kept' END AS status,
       count(*) AS stints, sum(possessions) AS possessions
FROM r
GROUP BY 1
