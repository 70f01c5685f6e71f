"""Spark jobs for a small online shop's daily data: landing, staging, the
product-popularity fact table, data-quality checks and shop analytics.

Subpackages:

- ``sources``: reading the shop tables, landing CSV batches, versioned table storage.
- ``functions``: column expressions (CSV field splitting, strict type conversion).
- ``operators``: DataFrame-in, DataFrame-out transformations and checks.
- ``plans``: jobs that read a folder of tables and compose the operators.
- ``streaming``: Structured Streaming versions of the event jobs.
"""

__version__ = "0.1.0"
