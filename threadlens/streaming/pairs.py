"""Incremental join of streaming comments to the latest version of their posts.

A stream-stream join is append-only, but a newer version of a post must update all of its joined
rows, regardless of age. Both sides are therefore persisted in tables partitioned by post ID
range, and each micro-batch reads only the affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.folders import Folder
from threadlens.operators.joins import lookup_join, salted_join
from threadlens.session import cached
from threadlens.sources.stored import KeyedTable, id_range_partition

_POST_COLUMNS = (
    "submission_id",
    "subreddit",
    "score",
    "timestamp_init",
    "post_fetched",
)
_COMMENT_COLUMNS = (
    "comment_id",
    "submission_id",
    "comment_score",
    "timestamp_comment",
    "comment_fetched",
)


def union_posts_and_comments(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Union posts and comments into one stream, where post rows have a null ``comment_id``."""
    renamed_posts = submissions.withColumnsRenamed(
        {"created_utc": "timestamp_init", "retrieved_at": "post_fetched"}
    )
    renamed_comments = comments.withColumnsRenamed(
        {
            "score": "comment_score",
            "created_utc": "timestamp_comment",
            "retrieved_at": "comment_fetched",
        }
    )
    return renamed_posts.select(*_POST_COLUMNS).unionByName(
        renamed_comments.select(*_COMMENT_COLUMNS), allowMissingColumns=True
    )


class CommentPairsTable:
    """Stores posts and comment-post pairs, including comments whose post has not arrived yet."""

    def __init__(self, folder: Folder, keep_superseded: int | None = None) -> None:
        self.folder = folder
        partition_expr = id_range_partition(F.col("submission_id"))
        make_table = partial(
            KeyedTable, partition=partition_expr, keep_superseded=keep_superseded
        )
        self._posts = make_table(
            folder / "posts", ["submission_id"], newest_by=["post_fetched"]
        )
        self._pairs = make_table(
            folder / "pairs",
            ["comment_id"],
            newest_by=["comment_fetched", "post_fetched"],
        )

    def exists(self) -> bool:
        return self._pairs.exists()

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch from ``union_posts_and_comments`` and join affected comments to posts.

        Affected comments are those in the batch plus the stored comments on the batch's posts.
        Stale versions among the stored comments are safe to include, because the pair with the
        latest fetch timestamps takes precedence.
        """
        is_post = F.col("comment_id").isNull()
        new_posts = self._posts.upsert(batch_df.filter(is_post).select(*_POST_COLUMNS))

        affected_comments = batch_df.filter(~is_post).select(*_COMMENT_COLUMNS)
        if self._pairs.exists():
            candidate_pairs = self._pairs.read_unmerged(
                self._pairs.partitions_of(new_posts)
            )
            changed_post_ids = new_posts.select("submission_id")
            existing_pairs = lookup_join(
                candidate_pairs, changed_post_ids, "submission_id", ["comment_id"]
            )
            affected_comments = affected_comments.unionByName(
                existing_pairs.select(*_COMMENT_COLUMNS)
            )
        with cached(affected_comments):
            posts = self._posts.look_up(affected_comments)
            pairs = salted_join(
                affected_comments, posts, ["submission_id"], ["comment_id"], how="left"
            )
            self._pairs.upsert(pairs)

    def read(self) -> DataFrame:
        """Return comment-post pairs, excluding comments with no matching post yet."""
        matched_pairs = self._pairs.read().filter(F.col("post_fetched").isNotNull())
        return matched_pairs.select(
            "comment_id", *_POST_COLUMNS[:-1], "comment_score", "timestamp_comment"
        )
