"""Structured Streaming versions of ingestion and scoring.

Every stream writes each micro-batch into its own ``batch_id=<n>`` folder,
where readers take the latest version, so a batch replayed after a restart
from the checkpoint replaces its earlier output instead of duplicating it: each
input row lands exactly once however the stream is batched or restarted.
"""
