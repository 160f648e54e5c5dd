WITH a AS (SELECT DISTINCT season_id, edition_id, game_id, action_number, type, details FROM actions),
f AS (SELECT *, coalesce(contains(details, '2/2') OR contains(details, '3/3'), false) AS is_last FROM a)
SELECT season_id, edition_id, game_id, action_number, type, details, is_last,
       CASE WHEN type IN ('FTA', 'FTM') AND is_last THEN type || '_PE' ELSE type END AS new_type
FROM f
