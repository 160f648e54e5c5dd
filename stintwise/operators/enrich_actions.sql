-- uses: enriched
SELECT season_id, edition_id, game_id, action_number, side, new_type,
       CAST(home_delta AS INTEGER) AS home_delta, CAST(away_delta AS INTEGER) AS away_delta,
       CAST(margin AS INTEGER) AS margin, game_type, game_phase
FROM enriched
