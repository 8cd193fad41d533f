"""Darwin Core occurrence records to search documents, as Spark jobs.

Reads occurrence archives, filters duplicate ids, interprets each record's
terms, dates, location, taxonomy, media and measurements into typed aspects
with data-quality issues, renders one JSON document per record and delivers
documents to a keyed table or as bounded bulk index requests.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks are shipped with each job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
