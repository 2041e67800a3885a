"""Incremental jobs that merge a new batch into existing tables instead of rebuilding them."""
