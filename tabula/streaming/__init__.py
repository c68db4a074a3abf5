"""Structured Streaming jobs: continuous loads and running state from arriving rows.

Each job takes a streaming DataFrame (any source: files landing in a folder,
a message bus) plus output and checkpoint paths, and returns the started
query. Progress and operator state live in the checkpoint, so a stopped job
restarted on the same checkpoint continues exactly where it left off. Each
module also has a reader for the job's final result.
"""
