-- The rules of each phase, by the tables that they change.
phases(phase, prefix, tables) AS (
    VALUES
    (1, 'P', ['users', 'posts', 'users', 'posts', 'users', 'channels', 'channels', 'channels']),
    (2, 'R', ['audits', 'jobs', 'linkmetadata', 'channelmemberhistory']),
    (3, 'D', ['posts', 'drafts', 'channels', 'emoji', 'reactions', 'teammembers', 'usergroups', 'groupmembers',
              'commands', 'outgoingwebhooks', 'incomingwebhooks']),
    (4, 'O', ['commands', 'channels', 'channels', 'posts', 'posts', 'threads', 'threadmemberships', 'reactions',
              'postspriority', 'postacknowledgements', 'channelmembers', 'channelmemberhistory', 'teammembers',
              'groupmembers', 'status', 'sidebarcategories', 'sidebarchannels', 'sessions', 'fileinfo',
              'preferences', 'preferences', 'preferences', 'preferences', 'preferences']),
    (5, 'E', ['posts', 'posts', 'posts', 'posts', 'posts', 'posts', 'posts', 'posts', 'posts']),
    (6, 'C', ['threads', 'posts', 'threads', 'channels', 'channels', 'channelmembers', 'channelmembers',
              'channelmembers', 'publicchannels', 'preferences', 'channelmembers', 'posts', 'sidebarcategories',
              'sidebarchannels'])
),
rule_list AS (
    SELECT row_number() OVER (ORDER BY phase, n)::INT AS step, prefix, prefix || n AS rule, table_name
    FROM phases, unnest(tables) WITH ORDINALITY AS each(table_name, n)
)
