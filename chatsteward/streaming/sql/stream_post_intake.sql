SELECT posts.id,
       CASE WHEN posts.createat IS NULL THEN 'no_time'
            WHEN channels.id IS NULL THEN 'no_channel'
            WHEN users.id IS NULL THEN 'no_author'
            ELSE 'accepted'
       END AS outcome,
       epoch_ms(posts.createat)::DATE AS post_date, channelid, userid
FROM posts LEFT JOIN channels ON channels.id = channelid LEFT JOIN users ON users.id = userid
