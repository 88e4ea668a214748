SELECT channelid, userid, roles, true AS schemeuser, false AS schemeguest, schemeadmin
FROM channelmembers JOIN users ON id = userid
WHERE channelmembers.schemeguest AND roles <> 'system_guest'
