"""Reusable DataFrame operators: joins, keys, members, versions, regions and aggregates."""
