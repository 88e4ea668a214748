WITH $post_properties
SELECT id, channelid, type, epoch_ms(TIMESTAMP '2025-03-10') AS deleteat, epoch_ms(TIMESTAMP '2025-03-10') AS updateat
FROM posts LEFT JOIN post_properties USING (props)
WHERE coalesce(posts.deleteat, 0) = 0
  -- The post types of the notices, as the chat server names them.
  AND CASE WHEN type IN ('system_add_to_channel', 'system_add_guest_to_chan')
           THEN actor = '"housebot000000000000000000"'
           ELSE type IN ('system_join_team', 'system_leave_team', 'system_add_to_team', 'system_remove_from_team',
                         'system_join_channel', 'system_leave_channel', 'system_purpose_change',
                         'system_header_change', 'system_guest_join_channel')
      END
