"""Structured Streaming jobs over posted rating messages.

Each job reads the posts table as a file stream with a checkpoint, so it can be stopped and
restarted at any point: the source offsets, the de-duplication state and the aggregation state are
recovered from the checkpoint, and every micro-batch writes its output to a folder named by its
batch id, replacing it on replay.  Together that gives exactly-once results.
"""
