SELECT id, deleteat, teamid, displayname, name, header, purpose,
       EXISTS (FROM siderows WHERE tablename = 'publicchannels' AND siderows.id = channels.id) AS was_listed
FROM channels
WHERE type = 'O'
