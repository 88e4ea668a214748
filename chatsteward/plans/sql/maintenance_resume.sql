WITH $full_maintenance
SELECT post.id, post.userid, post.channelid, post.rootid, post.createat, post.updateat,
       if(coalesce(post.deleteat, 0) = 0 AND root.deleteat <> 0, root.deleteat, post.deleteat) AS deleteat
FROM posts_4 post LEFT JOIN posts_4 root ON root.id = post.rootid
