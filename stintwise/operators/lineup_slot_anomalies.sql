WITH a AS (
  SELECT DISTINCT season_id, edition_id, game_id, action_number, h1, h2, h3, h4, h5, a1, a2, a3, a4, a5 FROM actions
), f AS (
  SELECT season_id, edition_id, game_id, action_number,
    CAST(len(list_filter([h1, h2, h3, h4, h5, a1, a2, a3, a4, a5], lambda x: x IS NULL)) AS INTEGER) AS null_slots,
    list_filter([h1, h2, h3, h4, h5], lambda x: x IS NOT NULL) AS hh,
    list_filter([a1, a2, a3, a4, a5], lambda x: x IS NOT NULL) AS aa
  FROM a
), g AS (
  SELECT season_id, edition_id, game_id, action_number, null_slots,
    len(hh) > len(list_distinct(hh)) AS repeated_home,
    len(aa) > len(list_distinct(aa)) AS repeated_away,
    len(list_intersect(hh, aa)) > 0 AS both_sides
  FROM f
)
SELECT * FROM g WHERE null_slots > 0 OR repeated_home OR repeated_away OR both_sides
