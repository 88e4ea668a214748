SELECT DISTINCT path
FROM (
    SELECT path FROM fileinfo
    UNION ALL SELECT thumbnailpath FROM fileinfo
    UNION ALL SELECT previewpath FROM fileinfo
    UNION ALL SELECT 'teams/' || id || '/teamIcon.png' FROM teams WHERE coalesce(lastteamiconupdate, 1) <> 0
    UNION ALL SELECT 'users/' || id || '/profile.png' FROM users
    UNION ALL SELECT 'emoji/' || id || unnest(['/image', '/image_deleted']) FROM siderows WHERE tablename = 'emoji'
)
WHERE path <> ''
