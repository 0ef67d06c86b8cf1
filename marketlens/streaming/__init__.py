"""Structured Streaming versions of the sales figures.

Each stream reads a raw table as files arrive, keeps its progress and state
in a checkpoint folder, and writes to a sink that tolerates restarts: a file
sink (exactly-once through its commit log) for appended rows, and an
idempotent per-batch write for aggregates. Running a stream again with the
same checkpoint resumes where it stopped, without loss or double counting.
"""
