-- Repairs, starting from the cleaned tables and posts_4.
repaired AS (
    WITH users AS (FROM users_1), posts AS (FROM posts_4), channels AS (FROM channels_3),
         threads AS (FROM threads_3), channelmembers AS (FROM members_3), preferences AS (FROM preferences_3),
         siderows AS (FROM siderows_3)
    FROM ($consistency_repair_run)
)
