"""Structured Streaming jobs over the fact feed and delivered sheet files.

Every job checkpoints its offsets (and state, where it keeps any) in the
checkpoint folder given to it, and writes from `foreachBatch` into
append-only tables tagged with the micro-batch id.  A batch replayed after
a restart produces the same rows under the same id, and every reader
resolves the current result deterministically from the tagged rows, so a
replay changes nothing and nothing is deleted.
"""
