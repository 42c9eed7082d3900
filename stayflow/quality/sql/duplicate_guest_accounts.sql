SELECT guest_id, email, count(*) OVER (PARTITION BY email) AS account_count,
    first(guest_id) OVER (PARTITION BY email ORDER BY joined_on NULLS LAST, guest_id) AS primary_guest_id
FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM current_guests)
WHERE email <> ''
QUALIFY account_count > 1
