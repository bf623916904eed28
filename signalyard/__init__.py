"""signalyard: market and economic signals as Spark DataFrame jobs.

Vendor prices, macro series, company filings and a live price topic go in;
technical and macro indicators, one ranked signal feed, alert tables and
data-quality reports come out. Every operator is a DataFrame transformation
that runs across all instruments and series at once, so the same code serves
a laptop session and a large cluster.

Layout:

- ``sources``    typed readers for the raw tables and parsers for vendor payloads
- ``functions``  reusable column expressions (rounding, formatting, parsing)
- ``operators``  domain operators, DataFrame in and DataFrame out
- ``streaming``  Structured Streaming jobs over the price topic
- ``plans``      ready-made jobs that read a folder of tables and return results
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (the HTML cleaner,
# the stream state function) are shipped by value, so executors need not
# have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
