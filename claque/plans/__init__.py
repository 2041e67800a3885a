"""Execution utilities: materialization, size checks, concurrent jobs and resumable runs."""
