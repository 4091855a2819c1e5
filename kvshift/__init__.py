"""kvshift: migrate type-tagged key-value items to a new schema on Spark, and prove nothing was lost.

Items are JSON objects whose every value is wrapped in a one-member object naming its type
(``{"s": text}``, ``{"n": digits}``, ``{"m": {...}}``, ``{"l": [...]}``).  The package reads such
exports, reshapes them with built-in DataFrame expressions (no Python UDFs on the hot path),
writes JSON that keeps empty values distinct from absent ones, and reconciles source with target.
"""

__all__ = ["session"]
