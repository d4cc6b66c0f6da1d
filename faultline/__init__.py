"""faultline: seismic event analytics on Spark.

The library cleans geolocated event catalogs, cuts them into sliding windows,
computes regional and per-grid-cell statistics (event counts, Gutenberg-Richter
b-values, magnitude, depth and inter-event timing), labels each window by what
follows it, rebalances rare classes, trains tree ensembles with MLlib, selects
alert thresholds, and scores new events in batch or as a stream.

Every operator takes and returns DataFrames; the jobs in ``faultline.plans``
and ``faultline.streaming`` wire them into end-to-end workloads.
"""

__version__ = "0.1.0"
