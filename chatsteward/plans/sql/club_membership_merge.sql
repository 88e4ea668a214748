WITH assessed AS (SELECT userid, action = 'add_to_team' AS qualifies FROM ($club_membership_actions) WHERE seq = 1),
members AS (SELECT * FROM channelmembers WHERE channelid = 'club0000000000000000000000')
SELECT userid, 'added' AS change, true AS schemeuser, true AS schemeadmin
FROM assessed ANTI JOIN members USING (userid)
WHERE qualifies
UNION ALL
SELECT userid, CASE WHEN schemeuser AND schemeadmin THEN 'kept' ELSE 'promoted' END, true, true
FROM members JOIN assessed USING (userid)
WHERE qualifies
UNION ALL
SELECT userid, 'removed', NULL, NULL FROM members JOIN assessed USING (userid) WHERE NOT qualifies
UNION ALL
SELECT userid, 'kept', schemeuser, schemeadmin FROM members ANTI JOIN assessed USING (userid)
