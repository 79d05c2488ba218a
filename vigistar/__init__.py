"""vigistar: a Spark warehouse and reporting engine for case-notification feeds.

The package cleanses a raw delimited feed, builds a star schema (calendar,
versioned location, profile and junk dimensions, and a fact table with stable
keys), reconciles each load against its source and answers the surveillance
reports from either the raw feed or the warehouse.
"""

__all__ = ["model"]
