"""Jobs that incrementally load raw feeds into stored tables."""
