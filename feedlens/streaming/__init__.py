"""Structured Streaming versions of the jobs: file-stream sources, stateful aggregations and sinks
that give the same final tables as the batch jobs, exactly once across stops and restarts."""
