"""Structured Streaming jobs that incrementally update tables as files arrive.

Every `stream_*` function returns a stream writer without a trigger. Run it with an available-now
trigger to process existing files and stop, or start it with a recurring trigger to keep running.
The checkpoint is kept in the store, so a later call with the same store resumes from the last run.
"""
