"""Code-to-label tables of the dump, as literal map expressions.

The labels are output values and must match the dump's documentation
character for character.  A code that is not listed, or NULL, gives NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# PostTypeId labels.
POST_TYPES = {
    1: "Question", 2: "Answer", 3: "Orphaned tag wiki", 4: "Tag wiki excerpt",
    5: "Tag wiki", 6: "Moderator nomination", 7: "Wiki placeholder",
    8: "Privilege wiki",
}

# Badge Class labels.
BADGE_CLASSES = {1: "Gold", 2: "Silver", 3: "Bronze"}

# LinkTypeId labels.
LINK_TYPES = {1: "Linked", 3: "Duplicate"}

# VoteTypeId labels.
VOTE_TYPES = {
    1: "AcceptedByOriginator", 2: "UpMod", 3: "DownMod", 4: "Offensive",
    5: "Favorite", 6: "Close", 7: "Reopen", 8: "BountyStart",
    9: "BountyClose", 10: "Deletion", 11: "Undeletion", 12: "Spam",
    15: "ModeratorReview", 16: "ApproveEditSuggestion",
}

# PostHistoryTypeId labels; 17 keeps its trailing space, 19 and 20 their full stops.
HISTORY_TYPES = {
    1: "Initial Title", 2: "Initial Body", 3: "Initial Tags", 4: "Edit Title",
    5: "Edit Body", 6: "Edit Tags", 7: "Rollback Title", 8: "Rollback Body",
    9: "Rollback Tags", 10: "Post Closed", 11: "Post Reopened",
    12: "Post Deleted", 13: "Post Undeleted", 14: "Post Locked",
    15: "Post Unlocked", 16: "Community Owned", 17: "Post Migrated ",
    18: "Question Merged - question merged with deleted question",
    19: "Question Protected - question was protected by a moderator.",
    20: "Question Unprotected - question was unprotected by a moderator.",
    21: "Post Disassociated - OwnerUserId removed from post by admin",
    22: "Question Unmerged - answers/votes restored to previously merged question",
    24: "Suggested Edit Applied", 25: "Post Tweeted",
    31: "Comment discussion moved to chat", 33: "Post notice added",
    34: "Post notice removed", 35: "Post migrated away",
    36: "Post migrated here", 37: "Post merge source",
    38: "Post merge destination", 50: "Bumped by Community User",
    52: "Question became hot network question (main) / Hot Meta question (meta)",
    53: "Question removed from hot network/meta questions by a moderator",
}

UNKNOWN = "Unknown"


def label(code: Column | str, mapping: dict[int, str]) -> Column:
    """Look a code up in a literal map; unlisted and NULL codes give NULL.

    The map is a constant, so Catalyst folds it once and the lookup runs in
    generated code with no Python involved.
    """
    code = F.col(code) if isinstance(code, str) else code
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(k).cast("bigint"), F.lit(v)) for k, v in sorted(mapping.items())))
    return F.when(code.isNotNull(), F.try_element_at(lookup, code.cast("bigint")))


def post_type(code: Column | str) -> Column:
    """Post type label for reports: unlisted or NULL codes become ``Unknown``."""
    return F.coalesce(label(code, POST_TYPES), F.lit(UNKNOWN))
