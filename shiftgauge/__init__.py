"""Workload-signal analytics for call centres, on Spark.

Untrusted feeds are cleaned with an audit trail of every correction, aggregated into agent-day
features and scored from 0 to 100. Scores support reviews of working conditions; they are never a
diagnosis or a rating of a person.
"""

__version__ = "0.1.0"
