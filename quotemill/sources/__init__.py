"""Readers and writers: the raw feed, provider responses, CSV landing files and stored tables."""
