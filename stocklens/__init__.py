"""stocklens: supplier price and stock analytics on Spark.

The library turns stored supplier responses (catalog API pages, captured product, search and
bundle-component pages) into prices, stock levels, minimum order values, outcomes and run
reports. Every operator is a plain function from DataFrames to a DataFrame, so jobs compose
with ``DataFrame.transform`` and Catalyst plans them as a whole.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Parts of the library run inside Python tasks (page parsing, workbooks, fetching). Pickling
# the package's code with the plan lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
