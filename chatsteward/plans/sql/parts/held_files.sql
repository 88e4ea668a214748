held_files AS (
    SELECT DISTINCT id AS postid, channelid, coalesce(deleteat, 0) = 0 AS live, trim(piece, ' ') AS fileid
    FROM posts, unnest(string_split(regexp_replace(fileids, '["\[\]]', '', 'g'), ',')) AS pieces(piece)
)
