SELECT posts.id, posts.userid AS old_userid, 'placeholder000000000000000' AS userid,
       CASE idle.rule WHEN 'P3' THEN 'P2' ELSE 'P4' END AS rule
FROM posts JOIN ($idle_account_purge) AS idle ON idle.id = posts.userid
