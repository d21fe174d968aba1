"""Restaurant search and recommendation on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
