-- Revision events, posts touched and revisions per calendar year and history type.
WITH labels(code, label) AS (VALUES
    (1, 'Initial Title'), (2, 'Initial Body'), (3, 'Initial Tags'), (4, 'Edit Title'), (5, 'Edit Body'),
    (6, 'Edit Tags'), (7, 'Rollback Title'), (8, 'Rollback Body'), (9, 'Rollback Tags'),
    (10, 'Post Closed'), (11, 'Post Reopened'), (12, 'Post Deleted'), (13, 'Post Undeleted'),
    (14, 'Post Locked'), (15, 'Post Unlocked'), (16, 'Community Owned'), (17, 'Post Migrated '),
    (18, 'Question Merged - question merged with deleted question'),
    (19, 'Question Protected - question was protected by a moderator.'),
    (20, 'Question Unprotected - question was unprotected by a moderator.'),
    (21, 'Post Disassociated - OwnerUserId removed from post by admin'),
    (22, 'Question Unmerged - answers/votes restored to previously merged question'),
    (24, 'Suggested Edit Applied'), (25, 'Post Tweeted'), (31, 'Comment discussion moved to chat'),
    (33, 'Post notice added'), (34, 'Post notice removed'), (35, 'Post migrated away'),
    (36, 'Post migrated here'), (37, 'Post merge source'), (38, 'Post merge destination'),
    (50, 'Bumped by Community User'),
    (52, 'Question became hot network question (main) / Hot Meta question (meta)'),
    (53, 'Question removed from hot network/meta questions by a moderator')),
counts AS (
    SELECT CAST(year(CreationDate) AS INTEGER) AS year, CAST(coalesce(PostHistoryTypeId, 0) AS BIGINT) AS history_type_id,
           count(DISTINCT Id) AS events, count(DISTINCT PostId) AS posts, count(DISTINCT RevisionGUID) AS revisions
    FROM post_history GROUP BY 1, 2)
SELECT c.year, c.history_type_id, l.label AS history_type, c.events, c.posts, c.revisions
FROM counts c LEFT JOIN labels l ON l.code = c.history_type_id
