"""Readers: topic dumps, live topics and the stored profile table."""
