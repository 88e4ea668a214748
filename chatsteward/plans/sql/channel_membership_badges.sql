WITH alumni AS (SELECT userid FROM channelmembers WHERE channelid = 'alumni00000000000000000000')
SELECT 'resident' AS badge, userid
FROM channelmembers
WHERE channelid = 'lobby000000000000000000000'
  AND userid NOT IN ('housebot000000000000000000', 'relaybot000000000000000000')
UNION ALL
SELECT 'mentor', userid
FROM channelmembers ANTI JOIN alumni USING (userid)
WHERE channelid = 'mentors0000000000000000000'
UNION ALL
SELECT 'alumnus', userid FROM alumni
