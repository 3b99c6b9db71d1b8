"""gleaner: retail-search crawl processing as Spark DataFrame jobs.

The package turns captured keyword searches into normalised product tables,
computes word statistics over text files, loads nested person records into
tables with a declared schema, and exports labelled image files as sharded
TFRecord training sets.  Every job is a chain of ``DataFrame -> DataFrame``
operators (``gleaner.operators``) over sources (``gleaner.sources``) and
sinks (``gleaner.sinks``); ``gleaner.plans`` wires them into runnable jobs.
"""

__all__ = ["session"]
