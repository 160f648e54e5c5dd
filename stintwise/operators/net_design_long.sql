-- uses: enriched
, s AS (
  SELECT h1, h2, h3, h4, h5, a1, a2, a3, a4, a5,
    CAST(CASE WHEN count(home_count) = count(*) THEN sum(home_count) END AS BIGINT) AS hp,
    CAST(CASE WHEN count(away_count) = count(*) THEN sum(away_count) END AS BIGINT) AS ap,
    CAST(CASE WHEN count(home_delta) = count(*) THEN sum(home_delta) END AS BIGINT) AS hpts,
    CAST(CASE WHEN count(away_delta) = count(*) THEN sum(away_delta) END AS BIGINT) AS apts
  FROM enriched
  GROUP BY h1, h2, h3, h4, h5, a1, a2, a3, a4, a5
), q AS (
  SELECT *, CAST(hp + ap AS DOUBLE) / 2 AS weight,
    100.0 * (CAST(hpts AS DOUBLE) / nullif(hp, 0) - CAST(apts AS DOUBLE) / nullif(ap, 0)) AS label,
    list_distinct(list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL)) AS home,
    list_distinct(list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL)) AS away
  FROM s
), kept AS (
  SELECT * FROM q
  WHERE weight >= 2 AND label IS NOT NULL AND len(list_intersect(home, away)) = 0
)
SELECT h1, h2, h3, h4, h5, a1, a2, a3, a4, a5, unnest(home) AS player_id, 1.0::DOUBLE AS value, label, weight FROM kept
UNION ALL
SELECT h1, h2, h3, h4, h5, a1, a2, a3, a4, a5, unnest(away) AS player_id, -1.0::DOUBLE AS value, label, weight FROM kept
