"""Structured Streaming over landed feed files."""
