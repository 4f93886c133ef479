"""Structured Streaming jobs that keep tables current as files land in a folder.

Every job takes the landing folder, the table folder and a checkpoint folder. The checkpoint
records which files were processed and, for running counts, the state; a job stopped and
started again with the same checkpoint processes only files it has not seen. Starting over
means a new table folder together with a new checkpoint folder, never one without the other.
Jobs run with ``availableNow`` triggers: each start processes everything that has landed and
stops, which is how a scheduled incremental job uses a stream. Jobs whose output is a running
total commit each batch's full result as a new version of a versioned table, so readers see
one complete result or the next, never a half-written one.
"""
