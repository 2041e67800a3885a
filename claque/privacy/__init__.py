"""Identifier encryption and pseudonymization, and maintenance of the encrypted archive."""
