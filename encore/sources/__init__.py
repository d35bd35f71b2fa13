"""Readers and writers for the stored tables and the positional text formats."""
