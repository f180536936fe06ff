"""tessera: degree analytics, traffic-sensor metrics and property-graph
queries as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (cleaning, exact rounding, time).
- ``sources``: readers and writers (edge-list text, saved run files, camera
  exports, reading messages, the metric store, the graph store).
- ``operators``: ``DataFrame -> DataFrame`` steps (degrees, distributions,
  traffic metrics, dashboards, graph traversal, message encoding).
- ``plans``: whole jobs and the named queries over a folder of tables.
- ``streaming``: the Structured Streaming traffic job.
"""

__version__ = "0.1.0"
