"""Batch jobs that detect buzzers, join the reports and load the warehouse."""
