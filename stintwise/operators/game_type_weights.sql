SELECT DISTINCT season_id, edition_id, game_id, type,
       CAST(CASE WHEN type = 'PO' THEN 2.0 WHEN type IS NOT NULL THEN 1.0 END AS DOUBLE) AS game_type
FROM games
