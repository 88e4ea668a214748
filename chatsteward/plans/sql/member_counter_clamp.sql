WITH compared AS (
    SELECT *, msgcount > totalmsgcount AS ahead, msgcountroot > totalmsgcountroot AS roots_ahead,
           lastviewedat > lastpostat AS view_ahead
    FROM channelmembers JOIN channels ON id = channelid
)
SELECT channelid, userid, if(ahead, totalmsgcount, msgcount) AS msgcount,
       if(roots_ahead, totalmsgcountroot, msgcountroot) AS msgcountroot,
       if(view_ahead, lastpostat, lastviewedat) AS lastviewedat,
       concat_ws(',', if(ahead, 'C6', NULL), if(roots_ahead, 'C7', NULL), if(view_ahead, 'C8', NULL)) AS rules
FROM compared
WHERE ahead OR roots_ahead OR view_ahead
