"""Structured Streaming jobs over landing folders: raw rows arrive as files, in landing order.

Each job keeps its progress in a checkpoint location, so a restarted job resumes where it
stopped without losing or doubling rows. Keyed upserts use streaming state (the current
survivor per key) and write through ``foreachBatch``; rewriting a batch's result is
idempotent, so a batch replayed after a failure changes nothing.
"""
