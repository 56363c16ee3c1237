"""Structured Streaming versions of the ingest, merge, traffic and session jobs.

Each job reads a raw table as a file stream with its declared schema, keeps
its progress and state in a checkpoint folder, and writes to an output folder
so that stopping and restarting it at any point gives the same final table.
"""
