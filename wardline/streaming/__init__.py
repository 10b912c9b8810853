"""Streaming jobs that incrementally update stored results as raw files or records arrive.

Each job is a configured `DataStreamWriter`. Start it with any trigger to run it as a service, or pass
it to `runner.catch_up` to process the available data and stop. Progress is tracked in the checkpoint folder,
late data is never dropped, and replaying a batch after a failure is idempotent.
"""
