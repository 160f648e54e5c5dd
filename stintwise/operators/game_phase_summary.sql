-- uses: enriched
SELECT season_id, game_type, game_phase, count(*) AS actions,
  CAST(coalesce(sum(home_count), 0) + coalesce(sum(away_count), 0) AS BIGINT) AS possessions,
  CAST(coalesce(sum(home_delta), 0) + coalesce(sum(away_delta), 0) AS BIGINT) AS points
FROM enriched GROUP BY season_id, game_type, game_phase
