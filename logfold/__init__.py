"""logfold: web-log and text-stream analytics on Spark.

The package turns raw access-log lines into typed request records, numbers
each visitor's requests into inactivity-gap sessions, decodes RSVP message
feeds, counts words over text files and sockets, and derives reports from all
of these.  Every job is expressed with DataFrames, window functions and
Structured Streaming so that Catalyst plans it and the work spreads over the
cluster.

Layout:

* ``sources``   -- readers for tables, text folders, sockets and feeds; sinks.
* ``functions`` -- ``Column -> Column`` building blocks (log parsing, tokens,
  RSVP decoding, time arithmetic).
* ``operators`` -- ``DataFrame -> DataFrame`` operators (sessionization,
  ordered pairs, top-k, rates, PageRank, hourly series).
* ``plans``     -- the batch jobs, one function per report.
* ``streaming`` -- the streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
