"""Structured Streaming jobs that keep reports and alerts up to date."""
