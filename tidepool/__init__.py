"""tidepool: event-stream analytics as plain Spark DataFrame functions.

Hot-item rankings over sliding windows, running and expiring word counts,
keyed window aggregates, enrichment from rule tables that change while a job
runs, lookups of current state, and restart-safe sources and sinks.  Every
operator is a ``DataFrame -> DataFrame`` function; Spark plans, shuffles,
stores state and recovers.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value in Python tasks.

    Pandas functions defined here run in Spark's Python workers.  Pickling
    them by value means workers need not have the package installed.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()
