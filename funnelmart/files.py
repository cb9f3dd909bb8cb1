"""Helpers for single-line metadata files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI as Spark resolves it, for libraries with other defaults."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = hadoop_path(spark, location)
    return file_system.isFile(path)


def write_line(spark: SparkSession, location: str, line: str) -> None:
    """Create or overwrite a file via a temp file, so readers see either the old or the new line."""
    file_system, temp_path = hadoop_path(spark, _temp_path(location))
    stream = file_system.create(temp_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop.Path(location), options)


def read_line(spark: SparkSession, location: str) -> str | None:
    """Return the line last written by :func:`write_line`, or None.

    Renames are not atomic on object stores, so a crash can leave only the completed temp file.
    """
    for candidate in (location, _temp_path(location)):
        content = _read_bytes(spark, candidate)
        if content.endswith(b"\n"):
            return content[:-1].decode()
    return None


def _temp_path(location: str) -> str:
    return f"{location}.draft"


def _read_bytes(spark: SparkSession, location: str) -> bytes:
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return b""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
