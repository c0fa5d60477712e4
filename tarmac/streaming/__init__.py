"""Structured Streaming jobs. Each checkpoints to a folder and tolerates micro-batch replays."""
