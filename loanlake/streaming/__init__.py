"""Structured Streaming versions of ingestion, labelling and monitoring of the loan feed.

The feed arrives as extract files in a landing folder; each stream reads it with the
feed's declared all-text schema and keeps its progress in a checkpoint folder, so a restart
resumes after the last committed batch without losing or repeating one.
"""
