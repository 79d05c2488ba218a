"""Readers and writers: the feed, the region rules, delivery files and warehouse storage."""
