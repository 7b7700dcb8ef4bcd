"""Table locations, log readers and writers."""
