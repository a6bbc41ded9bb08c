"""Structured Streaming variants of the warehouse jobs, fed by files as they are delivered."""
