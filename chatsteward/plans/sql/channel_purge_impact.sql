WITH $held_files,
archived AS (SELECT * FROM channels WHERE deleteat <> 0),
lost AS (
    SELECT id AS fileid FROM fileinfo
    EXCEPT
    SELECT fileid FROM held_files ANTI JOIN archived ON archived.id = channelid
)
SELECT a.id AS channelid, a.name, a.type,
       (SELECT count(*) FROM posts p WHERE p.channelid = a.id) AS posts,
       (SELECT count(DISTINCT userid) FROM posts p WHERE p.channelid = a.id) AS authors,
       (SELECT count(*) FROM reactions JOIN posts p ON p.id = postid WHERE p.channelid = a.id) AS reactions,
       (SELECT count(*) FROM threads JOIN posts p ON p.id = postid WHERE p.channelid = a.id) AS threads,
       (SELECT count(*) FROM channelmembers m WHERE m.channelid = a.id) AS members,
       (SELECT count(DISTINCT fileid) FROM held_files h JOIN lost USING (fileid) WHERE h.channelid = a.id)
           AS file_records
FROM archived a
