"""The results log: one row per rule per check run, stored as Parquet partitioned by ``run_id``.

Writing a run replaces that run's partition only (dynamic partition overwrite), so a rerun never
stacks rows and other runs stay exactly as they were. Reading a single run, such as the latest,
prunes every other partition.
"""

from __future__ import annotations

from itertools import count
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.schemas import RESULT_COLUMNS, RESULTS


def write_results(results: DataFrame, path: str) -> None:
    """Replace the runs present in ``results`` under ``path``; every other run is left untouched.

    Rows are hashed by run into as many writer tasks as the session has shuffle partitions, so each run partition gets one file and a backfill of many runs is written
    in parallel. The count is explicit so that adaptive execution does not merge the writers back
    into one task for a small log.
    """
    writers = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (results.select(*RESULT_COLUMNS)
     .repartition(writers, "run_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id")
     .parquet(path))


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The whole log under its declared schema, columns in log order."""
    return spark.read.schema(RESULTS).parquet(path).select(*RESULT_COLUMNS)


#: A local folder looks for a file and makes it in two steps, so this process claims one number at a time.
_CLAIMING = Lock()


def claim_run_id(spark: SparkSession, path: str) -> int:
    """A run number for the log at ``path`` that no other run gets: one above the highest so far.

    The number is claimed by a file that only one run can create. Runs that start together get
    numbers in a row, and a run that fails after its claim leaves a gap.
    """
    highest = read_results(spark, path).agg(F.max("run_id")).first()[0] or 0
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    claims = hadoop.Path(f"{path.rstrip('/')}/_claims")
    store = claims.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(claims)
    for run_id in count(highest + 1):
        claim = hadoop.Path(claims, str(run_id))
        try:
            with _CLAIMING:
                store.create(claim, False).close()
            return run_id
        except Py4JJavaError:
            if not store.exists(claim):  # the store refused for another reason
                raise


# A pass-rate history is a results log kept across runs; appending a run replaces only that run.
append_history = write_results
read_history = read_results
