"""Structured Streaming jobs that consume the mark entry feed.

Entries can arrive weeks late and must still be processed, so no job uses a watermark. State is
instead kept on disk and bounded by the exam: use a separate output folder for each sitting so that
state does not accumulate across sittings.

Each job stores its checkpoint and tables in its own folder under ``output``. Restarted with the
same ``output``, it resumes from the checkpoint without losing or duplicating entries.
"""
