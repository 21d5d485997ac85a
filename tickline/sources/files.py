"""Small files and folders on the file system that holds the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, pattern: str, depth: int = 1) -> list[str]:
    """The last ``depth`` steps of the paths that match a glob pattern."""
    target, files = _open(spark, pattern)
    return ["/".join(found.getPath().toString().split("/")[-depth:]) for found in files.globStatus(target) or []]


def read_text(spark: SparkSession, path: str) -> str:
    target, files = _open(spark, path)
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, text: str, path: str) -> None:
    """Makes a file appear with its whole text; fails if there is one."""
    draft, files = _open(spark, f"{path}.draft-{spark.sparkContext._jvm.java.util.UUID.randomUUID()}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    keep = spark.sparkContext._gateway.new_array(rename, 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(draft, _open(spark, path)[0], keep)


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a file or folder.  Only for what the same run made."""
    target, files = _open(spark, path)
    files.delete(target, True)
