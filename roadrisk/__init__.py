"""roadrisk: incident-risk analytics on Apache Spark.

Raw traffic-incident reports are split by time, cleaned, binned per road
segment and hour, enriched with weather, loop-detector and calendar feeds,
given rolling history and graph-centrality features, and fed to MLlib models
that rank upcoming hotspots. Every step is a DataFrame transformation, so
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
