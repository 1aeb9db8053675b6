"""adlens: ad-exchange log analytics on Spark.

Ingests raw ad-request logs into typed tables, reports funnel measures by
location, carrier, network, device, OS, platform and app, enriches points with
business areas, counts points of interest in reverse-geocoder replies and
builds weighted audience profiles by linking device identifiers into users
with distributed connected components.

Every operator is a function from DataFrames to DataFrames; the jobs in
``adlens.plans`` read a data folder and compose them.
"""

__version__ = "0.1.0"
