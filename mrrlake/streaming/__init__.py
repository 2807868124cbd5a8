"""Structured Streaming over the subscription change feed."""

from mrrlake.streaming.changes import ChangeFeedJob, split_changes

__all__ = ["ChangeFeedJob", "split_changes"]
