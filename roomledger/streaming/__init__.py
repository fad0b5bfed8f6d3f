"""Structured Streaming jobs: host changes kept current by overwrite, a
running count of booked listings per day, and review ingestion with
de-duplication and quarantine.

Every job checkpoints its progress and state in a folder the caller names
(on a cluster, under the shared checkpoint folder); a restart from the same
folder continues where the last committed micro-batch ended.
"""
