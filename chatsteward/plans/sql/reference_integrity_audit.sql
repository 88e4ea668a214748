WITH links(reference, parent, targets) AS (
    SELECT 'posts.userid', 'users', list(userid) FROM posts
    UNION ALL SELECT 'posts.channelid', 'channels', list(channelid) FROM posts
    UNION ALL SELECT 'posts.rootid', 'posts', list(rootid) FROM posts
    UNION ALL SELECT 'posts.originalid', 'posts', list(originalid) FROM posts
    UNION ALL SELECT 'reactions.userid', 'users', list(userid) FROM reactions
    UNION ALL SELECT 'reactions.postid', 'posts', list(postid) FROM reactions
    UNION ALL SELECT 'threads.postid', 'posts', list(postid) FROM threads
    UNION ALL SELECT 'channels.creatorid', 'users', list(creatorid) FROM channels
    UNION ALL SELECT 'channels.teamid', 'teams', list(teamid) FROM channels
    UNION ALL SELECT 'channelmembers.userid', 'users', list(userid) FROM channelmembers
    UNION ALL SELECT 'channelmembers.channelid', 'channels', list(channelid) FROM channelmembers
    UNION ALL SELECT 'sessions.userid', 'users', list(userid) FROM sessions
    UNION ALL SELECT 'preferences.userid', 'users', list(userid) FROM preferences
),
parents AS (
    SELECT 'users' AS parent, id FROM users
    UNION ALL SELECT 'channels', id FROM channels
    UNION ALL SELECT 'posts', id FROM posts
    UNION ALL SELECT 'teams', id FROM teams
),
uses AS (
    SELECT reference, true AS used, target, target <> '' AND id IS NULL AS broken
    FROM (SELECT reference, parent, unnest(targets) AS target FROM links) AS each
    LEFT JOIN parents ON parents.parent = each.parent AND id = target
)
SELECT reference, count(used) AS n_rows, count(used) FILTER (target IS NULL) AS n_null,
       count(*) FILTER (target = '') AS n_empty, count(*) FILTER (broken) AS n_broken,
       count(DISTINCT target) FILTER (broken) AS missing_ids
FROM (SELECT reference FROM links) LEFT JOIN uses USING (reference)
GROUP BY reference
