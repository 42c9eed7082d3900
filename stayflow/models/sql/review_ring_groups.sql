WITH RECURSIVE praise AS (
    SELECT host_id, guest_id
    FROM current_reviews JOIN current_listings USING (listing_id)
    WHERE rating = 5 AND guest_id IS NOT NULL AND host_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
), links (from_type, from_id, to_type, to_id) AS (
    SELECT 'host', host_id, 'guest', guest_id FROM praise
    UNION ALL
    SELECT 'guest', guest_id, 'host', host_id FROM praise
), reached (host_id, member_type, member_id) AS (
    SELECT host_id, 'host', host_id FROM praise
    UNION
    SELECT host_id, to_type, to_id FROM reached JOIN links ON from_type = member_type AND from_id = member_id
), members AS (
    SELECT member_type, member_id, min(host_id) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) FILTER (member_type = 'guest') OVER (PARTITION BY group_id) AS guest_count,
    count(*) FILTER (member_type = 'host') OVER (PARTITION BY group_id) AS host_count
FROM members
