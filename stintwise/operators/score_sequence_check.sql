-- uses: enriched
, r AS (
  SELECT *,
    CASE WHEN side = 'home' THEN home_delta WHEN side = 'away' THEN away_delta END AS pts,
    CASE WHEN home_delta > 0 THEN 'home' WHEN away_delta > 0 THEN 'away' END AS scorer,
    CASE new_type WHEN '2FGM' THEN 2 WHEN '3FGM' THEN 3 WHEN 'FTM' THEN 1 WHEN 'FTM_PE' THEN 1 ELSE 0 END AS val
  FROM enriched WHERE home_delta IS NOT NULL AND away_delta IS NOT NULL
), c AS (
  SELECT season_id, edition_id, game_id, action_number, new_type AS type,
    CAST(home_delta AS INTEGER) AS home_delta, CAST(away_delta AS INTEGER) AS away_delta,
    CASE WHEN home_delta < 0 OR away_delta < 0 THEN 'decrease'
         WHEN home_delta > 0 AND away_delta > 0 THEN 'both'
         WHEN coalesce(pts, 0) <> val OR (scorer IS NOT NULL AND (side IS NULL OR scorer <> side)) THEN 'mismatch'
    END AS problem
  FROM r
)
SELECT * FROM c WHERE problem IS NOT NULL
