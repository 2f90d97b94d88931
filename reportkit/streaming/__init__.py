"""Structured Streaming versions of the feeds.

Every query keeps its progress in a checkpoint folder under the shared
folder, so a stopped or failed query restarts where it left off.  Sinks
written from ``foreachBatch`` replace the batch's own partition
(``batch_id``), so a batch that is run again after a failure never adds
copies: together with the file source's progress log this is exactly-once.
"""
