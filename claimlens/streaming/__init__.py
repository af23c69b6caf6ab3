"""Structured Streaming jobs that keep the claims tables and monitors current."""
