"""Column-level building blocks: lenient parsing of feed text and calendar attributes."""
