"""Structured Streaming jobs: turnover kept up to date as posting extract
files arrive, extract batches loaded as their folders arrive, and run
state kept current from streamed run-log images."""

from ledgerlake.streaming.extracts import ExtractBatchStream
from ledgerlake.streaming.postings import PostingTurnoverStream
from ledgerlake.streaming.runlog import RunStateStream

__all__ = ["ExtractBatchStream", "PostingTurnoverStream", "RunStateStream"]
