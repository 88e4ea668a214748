WITH cases AS (
    SELECT idle_days, is_guest, epoch_ms(TIMESTAMP '2025-03-10' - to_days(idle_days)) AS threshold
    FROM unnest([31, 91, 182, 365, 730, 1461]) AS limits(idle_days), unnest([false, true]) AS kinds(is_guest)
),
accounts AS (
    SELECT u.id, coalesce(contains(roles, 'system_guest'), false) AS guest, last_activity,
           (SELECT count(*) FROM posts p WHERE p.userid = u.id) AS n_posts,
           (SELECT max(p.createat) FROM posts p WHERE p.userid = u.id) AS last_post,
           (SELECT count(*) FROM channelmembers m WHERE m.userid = u.id) AS n_memberships
    FROM users u JOIN ($user_last_activity) ON userid = u.id
)
SELECT idle_days, is_guest, count(id) AS accounts, coalesce(sum(n_posts), 0)::BIGINT AS posts,
       coalesce(sum(n_memberships), 0)::BIGINT AS memberships,
       count(*) FILTER (last_post > threshold) AS still_posting
FROM cases LEFT JOIN accounts ON guest = is_guest AND last_activity < threshold
GROUP BY idle_days, is_guest
