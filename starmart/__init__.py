"""A dimensional warehouse for yearly electricity generation, built on PySpark.

``functions`` and ``operators`` provide reusable column and DataFrame transformations, ``sources``
reads and writes tables, ``plans`` contains the batch jobs and ``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
