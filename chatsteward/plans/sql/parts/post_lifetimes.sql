-- One row per post and lifetime that applies to it.
$post_properties,
post_lifetimes AS (
    SELECT id, createat, rule, days
    FROM posts LEFT JOIN post_properties USING (props),
         LATERAL (VALUES
             ('E2', 2, starts_with(message, '``BOT-AUTODELETE-DAY``')),
             ('E3', 7, starts_with(message, '``BOT-AUTODELETE-WEEK``')),
             ('E4', 31, regexp_matches(message, '(?s)^``AUTODELETE.*``')),
             ('E5', 2, starts_with(message, '``AUTODELETE-DAY``')),
             ('E6', 7, starts_with(message, '``AUTODELETE-WEEK``')),
             ('E7', 1, lifetime = '"day"'),
             ('E8', 7, lifetime = '"week"'),
             ('E9', 31, lifetime IS NOT NULL)
         ) AS candidates(rule, days, applies)
    WHERE applies AND coalesce(deleteat, 0) = 0 AND NOT ispinned AND createat IS NOT NULL
)
