WITH actual AS (
    SELECT rootid AS postid, count(*) AS replies, list_sort(list_distinct(list(userid))) AS authors
    FROM posts
    GROUP BY rootid
)
SELECT postid, threads.replycount AS old_replycount, replies AS replycount, authors AS participants
FROM threads JOIN actual USING (postid)
WHERE threads.replycount <> replies
   OR NOT json_valid(threads.participants)
   OR json(CASE WHEN json_valid(threads.participants) THEN threads.participants END)::VARCHAR
      <> to_json(authors)::VARCHAR
