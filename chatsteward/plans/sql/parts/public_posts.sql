public_posts AS (
    SELECT posts.channelid, teams.name || '|' || channels.name AS label, posts.userid, posts.createat
    FROM posts, channels, teams
    WHERE channels.id = posts.channelid AND teams.id = channels.teamid
      AND channels.type = 'O' AND posts.deleteat = 0 AND posts.createat IS NOT NULL
)
