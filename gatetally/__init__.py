"""Payment reconciliation and sales reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from gatetally.config import ReportConfig

__all__ = ["ReportConfig"]

# Pickle the few Python helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
