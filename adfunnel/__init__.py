"""adfunnel: a Spark-native warehouse for advertising-delivery funnels.

A raw, day-partitioned delivery log (one row per funnel event) is turned into
detail tables (targeting, bid settlement, impressions, registrations) and then
into audience, reach and exposure-rate marts and cubes by source, channel,
device and demographic.  Every transform is a plain function from DataFrames
to a DataFrame, so many days are processed in one Catalyst plan; only the
modules in ``adfunnel.sources`` and ``adfunnel.plans`` read or write storage.

Layout:

* ``adfunnel.schemas``    column lists, code lists and table layouts
* ``adfunnel.functions``  column-level enrichment (payloads, demographics, time, ids)
* ``adfunnel.operators``  table-level transforms (detail, bidding, marts, audits)
* ``adfunnel.sources``    the raw inputs, the warehouse catalog and JDBC
* ``adfunnel.plans``      subject pipelines, backfills and runnable reports
* ``adfunnel.streaming``  incremental ingestion of newly landed log files
"""

__version__ = "0.1.0"
