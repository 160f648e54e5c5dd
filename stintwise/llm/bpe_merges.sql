-- Byte-pair encoding of many words at once.  Reads pieces (word, pos, id: a word's
-- bytes as token ids in order) and merges (l, r, merged: the pairs that may join, of
-- which the smallest merged id goes first).  Each round lays a word's neighbouring
-- tokens out as rows (place, id, next_id), finds the leftmost of its first-ranked pairs,
-- kept as one number (merged id, and a byte for the place), and puts the merged token in
-- the pair's place.  A word is done when none of its pairs is in merges.
WITH RECURSIVE tokens(word, ids, round) AS (
    SELECT word, list(id ORDER BY pos), 0 FROM pieces GROUP BY word
    UNION ALL
    SELECT
        word,
        list_concat(
            list_append(list_slice(ids, 1, (pair & 255) - 1), (pair >> 8)::INTEGER),
            list_slice(ids, (pair & 255) + 2, len(ids))
        ),
        round + 1
    FROM tokens
    JOIN (
        SELECT word, min((merged::BIGINT << 8) | place) AS pair
        FROM (
            SELECT
                word,
                unnest(range(1, len(ids))) AS place,
                unnest(list_slice(ids, 1, len(ids) - 1)) AS id,
                unnest(list_slice(ids, 2, len(ids))) AS next_id
            FROM tokens WHERE len(ids) > 1
        )
        JOIN merges ON id = l AND next_id = r
        GROUP BY word
    ) USING (word)
)
SELECT word, arg_max(ids, round) AS ids FROM tokens GROUP BY word ORDER BY word
