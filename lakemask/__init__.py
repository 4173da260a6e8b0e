"""lakemask: mask change-data-capture documents on their way into a data lake.

The library reads change envelopes (one JSON document per line, as document
databases emit them), validates and binds them to a typed envelope, sends each
changed document to an HTTP service with bounded, ordered, retrying calls, and
files the result as hour-bucketed gzip JSON lines.  Every stage is a
``DataFrame -> DataFrame`` function, so the same code serves batch backfills and
Structured Streaming jobs.

Sub-packages:

* ``functions``  column expressions: envelope validation, binding, serialization,
  document ids, hour buckets.
* ``sources``    landing-folder readers (batch and streaming).
* ``operators``  the enrichment operator (``mapInArrow`` with an ordered, bounded
  call loop), its transports, de-duplication and descriptor flattening.
* ``sinks``      gzip JSON lake writers, hourly buckets, rolling and compaction.
* ``streaming``  the streaming masking job and stream reports.
* ``plans``      composed batch jobs and reports over tables.
"""

__version__ = "0.1.0"
