"""File and directory helpers for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one ``file_name`` row per input file of ``df``. The names stay in the JVM."""
    spark = df.sparkSession
    names = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        names, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("file_name")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. The file must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark resolves it."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
