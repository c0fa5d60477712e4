"""Predefined entry points that run each job against a data directory.

Each public function takes `(spark, data_dir)` and returns a DataFrame. A run writes its output to
a new directory under `spark.checkpoint.dir` and treats the data directory as read-only.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import audits, models, publishing

Plan = Callable[[SparkSession, str], DataFrame]
