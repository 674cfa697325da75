"""shelfcheck: a Spark audit of library catalogue data quality.

The library joins bibliographic records, call numbers, copies, shelving
locations, staff accounts and the organisation tree, applies declarative
rules that find copies whose shelving evidence contradicts their record,
assigns each finding to its library system, removes findings that reviewers
dismissed, and publishes capped per-system reports with links and manifests.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
