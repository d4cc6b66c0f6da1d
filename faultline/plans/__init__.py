"""End-to-end jobs.

Each job takes a Spark session and the folder of a table set and returns a
DataFrame.  Jobs that store results write them under the run's table folder
(see :mod:`faultline.session`) and return the written table, which also cuts
the lineage for whatever reads it next.
"""
