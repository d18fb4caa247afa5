"""candlewick: market time-series features, labels, models and monitoring as Spark jobs.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``symbol`` so the same
code serves one series or thousands, in batch and on Structured Streaming.
"""

from candlewick.schema import CORE_FEATURES, FEATURES, OPTIONAL_FEATURES

__all__ = ["FEATURES", "CORE_FEATURES", "OPTIONAL_FEATURES"]
