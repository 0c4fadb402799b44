"""Streaming jobs and their queryable results.

The functions named after queries run a job over the stored tables under `root`
(the table's folder read as a stream, processed with ``availableNow``) in a new
run folder under the session's checkpoint folder, and return the job's output
read back as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.operators import trends as TR
from retailpulse.plans.alerts import run_alert_catch_up
from retailpulse.session import run_folder
from retailpulse.sources.tables import read_path, read_table, table_path


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


__all__ = [
           ]
