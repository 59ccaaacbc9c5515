"""Idempotent batch jobs that each read from one location and write to another."""
