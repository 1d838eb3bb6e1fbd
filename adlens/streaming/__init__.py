"""Structured Streaming versions of the location report, the category counts
and the row-tag export, restartable from their checkpoints."""
