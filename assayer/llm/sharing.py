"""Broadcast helpers for models and tokenizers, whose size does not depend on the corpus."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes an object together with its class definition, and unpickles as the object itself."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package to be installed on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
