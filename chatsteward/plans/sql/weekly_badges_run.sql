WITH catalog AS (
    SELECT position::INT AS position, badge
    FROM unnest([
        'bot', 'week_posts', 'week_chars', 'medal_1', 'medal_2', 'medal_3', 'tier_50000', 'tier_20000',
        'tier_10000', 'tier_5000', 'tier_2000', 'tier_1000', 'tier_500', 'tier_200', 'tier_100', 'tier_50',
        'tier_10', 'tier_1', 'founder', 'resident', 'mentor', 'alumnus', 'retired'
    ]) WITH ORDINALITY AS badges(badge, position)
),
holders AS (
    SELECT award AS badge, userid, score FROM ($weekly_top_posters)
    UNION ALL
    SELECT badge, userid, CASE WHEN starts_with(badge, 'medal') THEN posts END FROM ($post_count_badges)
    UNION ALL
    SELECT badge, userid, NULL FROM ($channel_membership_badges)
    UNION ALL
    VALUES ('bot', 'housebot000000000000000000', NULL), ('bot', 'relaybot000000000000000000', NULL),
           ('founder', 'ignored0000000000000000000', NULL), ('retired', 'placeholder000000000000000', NULL)
)
SELECT position, badge, coalesce(userid, '') AS userid, score FROM catalog LEFT JOIN holders USING (badge)
