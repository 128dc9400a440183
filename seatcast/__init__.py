"""seatcast: Spark jobs for survey panels, poll cross-tabs, census post-stratification
and seat-level vote forecasting.

Every public job is a function of DataFrames (or of a SparkSession and a folder of
Parquet tables) that returns a lazy DataFrame; Catalyst plans the work and the rows
stay on the executors.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers,
    so grouped pandas functions run on executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
