"""Structured Streaming jobs.

Each job reads a table as a stream of landed files, keeps its state in the
checkpoint folder, and appends the rows a micro-batch changes to its sink
(``callscope.sources.changes``), so a restart resumes from the checkpoint and a
micro-batch that is run again changes nothing.
"""
