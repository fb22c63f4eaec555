"""Profile, clean and load source tables with Spark."""

import sys

from pyspark import cloudpickle

from tablewash.operators.cleaning import clean
from tablewash.settings import CleaningSettings, Limits, Role

__all__ = ["CleaningSettings", "Limits", "Role", "clean"]

# Pickle the few executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
