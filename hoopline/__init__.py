"""Spark jobs that take team season statistics from scraped pages through
landing files, a ledgered raw table, staging, incremental merges, data tests,
a points regression and ranked reports."""

import sys

from pyspark import cloudpickle

# Python code that runs in tasks (the CSV and HTML helpers) is shipped with
# the tasks by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from hoopline.session import build_session

__all__ = ["build_session"]
