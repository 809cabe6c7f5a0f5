"""Idempotent batch jobs that update stored tables or deliver files."""
