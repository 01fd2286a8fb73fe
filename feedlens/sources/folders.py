"""Directory helpers built on the Hadoop FileSystem API, which has no PySpark equivalent."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def has_data_files(spark: SparkSession, location: str) -> bool:
    """Return whether a directory contains anything other than hidden or metadata files."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{location}/[^_.]*")
    return bool(file_system.globStatus(pattern))
