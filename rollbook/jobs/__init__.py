"""Batch jobs that write tables for downstream consumers: publishing, refresh, history and exports.

Each job takes its output locations as arguments. They default to scratch space, which is useful
for trial runs.
"""
