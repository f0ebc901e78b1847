"""Load plans: position tracking, id-range chunking, incremental loads, rewinds and rebuilds."""
