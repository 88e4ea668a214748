side_tables(table_name) AS (
    SELECT unnest([
        'status', 'teammembers', 'publicchannels', 'channelmemberhistory', 'threadmemberships', 'postspriority',
        'postacknowledgements', 'drafts', 'emoji', 'usergroups', 'outgoingwebhooks', 'incomingwebhooks',
        'groupmembers', 'sidebarcategories', 'sidebarchannels', 'commands', 'audits', 'jobs', 'linkmetadata'
    ])
)
