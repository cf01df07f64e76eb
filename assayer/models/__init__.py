"""Machine learning models, implemented as `pyspark.ml` estimators over named columns."""
