$post_properties,
counted_posts AS (
    SELECT posts.id, userid, username, posts.createat, length(message) AS chars
    FROM posts JOIN post_properties USING (props) JOIN users ON users.id = userid
    WHERE deleteat = 0 AND NOT from_webhook
)
