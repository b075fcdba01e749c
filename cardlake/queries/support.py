"""What the queries have in common."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cardlake.errors import NoModel, NotEnoughData
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import create_scratch_folder
from cardlake.sources.tables import Table, open_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def create_scratch_table(spark: SparkSession, label: str) -> Table:
    """A table in scratch space that has not been written yet."""
    return open_table(spark, create_scratch_folder(spark, label))


def empty_on_missing_input(schema: str) -> Callable[[Query], Query]:
    """Make a query warn and return no rows of `schema` if it lacks a model or data to work on."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (NoModel, NotEnoughData) as reason:
                log.warning("%s returns no rows: %s", query.__name__, reason)
                return create_small_df(spark, schema)

        return guarded

    return decorate
