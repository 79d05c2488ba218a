"""Structured Streaming over delivery files as they land."""
