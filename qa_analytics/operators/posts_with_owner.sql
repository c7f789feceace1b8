-- Newest post snapshots whose owner is a known user, with the owner's sign-up time.
WITH latest_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST,
            Score DESC NULLS LAST, CommentCount DESC NULLS LAST, ViewCount DESC NULLS LAST) AS rn
        FROM posts) WHERE rn = 1
)
SELECT p.Id, p.PostTypeId, p.CreationDate, p.OwnerUserId, u.CreationDate AS owner_created
FROM latest_posts p JOIN users u ON p.OwnerUserId = u.Id
