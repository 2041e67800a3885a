"""Account, timing and content analytics."""
