"""Image-tree scans, the compacted Parquet copy, result writes and written-file profiles.

The tree is read with Spark's ``binaryFile`` source: the listing is distributed across
executors for large trees, the name pattern is applied during listing, and Spark never lists
hidden names (``_``/``.`` prefixes). Selecting columns without ``content`` never opens files.
Storage is reached through Hadoop's FileSystem API, so any Hadoop URI works (HDFS, object
stores with their connector, local files).
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.paths import DEFAULT_SUFFIX, label_from_path
from pixelfold.sources import image_copy, versioned

log = logging.getLogger("pixelfold.sources")

MIB = 1024 * 1024
BROADCAST_ROWS = 1_000_000
SUCCESS_MARKER = "_SUCCESS"
COMPACT_COLUMNS = image_copy.COLUMNS
# first marker of a JPEG file
JPEG_START = b"\xff\xd8"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists; any storage error counts as absent."""
    try:
        fs, hpath = _hadoop_path(spark, path)
        return bool(fs.exists(hpath))
    except Exception as exc:  # unreachable storage is treated as a missing copy
        log.warning("could not check %s: %s", path, exc)
        return False


def has_marker(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> bool:
    """True when a written folder carries its completion marker."""
    return path_exists(spark, f"{folder.rstrip('/')}/{marker}")


def scan_files(
    spark: SparkSession, root: str, glob: str = f"*{DEFAULT_SUFFIX}", with_content: bool = True
) -> DataFrame:
    """One row per file under ``root`` at any depth whose name matches ``glob`` (case-sensitive).

    Columns: ``path, modification_time, length, [content,] label``. Empty files, and names
    starting with ``_`` or ``.``, are not listed. ``path`` is the plain path as the source
    reports it (not percent-encoded).
    """
    reader = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    cols = [F.col("path"), F.col("modificationTime").alias("modification_time"), F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return reader.filter(F.col("length") > 0).select(*cols, label_from_path("path").alias("label"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def has_copy(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished copy: a committed version, or a Parquet folder with its marker."""
    try:
        return versioned.current_version(spark, path) is not None or has_marker(spark, path)
    except Exception as exc:  # a storage error counts as no copy
        log.warning("could not check %s: %s", path, exc)
        return False


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The current committed version under ``path``, or the plain Parquet folder itself."""
    return image_copy.read(spark, path)


def compact(df: DataFrame, path: str) -> bool:
    """Makes ``path, label, content`` the current rows of the copy at ``path``.

    The previous copy stays readable until the new one is committed and is never deleted.
    A failed write is reported and returns False instead of raising.
    """
    try:
        image_copy.replace(df, path)
        return True
    except Exception as exc:  # the caller goes on from the listing; the next run retries the copy
        log.warning("could not write the compacted copy to %s: %s", path, exc)
        return False


def compact_tree(spark: SparkSession, root: str, compact_path: str, glob: str = f"*{DEFAULT_SUFFIX}") -> DataFrame:
    """First run: list the tree, write the compacted copy and commit it, return the copy.

    If the copy cannot be written the failure is logged and the listing itself is returned.
    """
    listing = scan_files(spark, root, glob).select(*COMPACT_COLUMNS)
    return read_copy(spark, compact_path) if compact(listing, compact_path) else listing


def load_images(
    spark: SparkSession,
    root: str,
    compact_path: str,
    glob: str = f"*{DEFAULT_SUFFIX}",
    refresh: bool = False,
) -> DataFrame:
    """Compacted-first load of ``path, label, content``.

    With a finished copy present (a committed version, or a Parquet folder with its
    ``_SUCCESS`` marker) and ``refresh`` false, the copy is read and the tree is not touched;
    rows that a stream or a refresh put there are among its rows. With ``refresh``, the parts of
    the copy that differ from the tree are written anew. Without a copy, the tree is listed once,
    and the freshly written copy is returned.
    """
    if has_copy(spark, compact_path):
        try:
            if refresh:
                image_copy.refresh(scan_files(spark, root, glob), compact_path)
            return read_copy(spark, compact_path).select(*COMPACT_COLUMNS)
        except Exception as exc:  # an unreadable copy counts as absent
            log.warning("compacted copy at %s is unreadable: %s", compact_path, exc)
    return compact_tree(spark, root, compact_path, glob)


def write_result(df: DataFrame, path: str, target_files: int | None = None) -> str:
    """Writes a result as a new committed version under ``path``; returns the version folder.

    The new version replaces the previous one for readers (``read_copy``) without deleting
    it. ``target_files`` caps the file count via ``coalesce``, which never adds files and
    never shuffles: apply it to materialised data so it does not shrink the parallelism of
    the work that produced it.
    """
    if target_files is not None:
        if int(target_files) != target_files:
            raise ValueError("target_files must be an integer")
        df = df.coalesce(max(1, int(target_files)))
    return versioned.write_version(df, path)


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size profile of a written folder's data files (names not starting with ``_`` or ``.``).

    Lists the folder with the ``binaryFile`` source reading only ``length``, so no file is
    opened; the sizes are aggregated on the executors. Zero-row data files count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("length")
    mib = F.col("length").cast("double") / F.lit(float(MIB))
    stats = files.agg(F.count(F.lit(1)).alias("n_files"), F.sum(mib).alias("total_mib"), F.min(mib).alias("min_mib"), F.max(mib).alias("max_mib"))
    return stats.select(
        F.col("n_files").cast("long"),
        "total_mib",
        F.try_divide(F.col("total_mib"), F.col("n_files").cast("double")).alias("avg_mib"),
        "min_mib",
        "max_mib",
    )


def read_images(spark: SparkSession, root: str | list[str], glob: str = f"*{DEFAULT_SUFFIX}") -> DataFrame:
    """Files under ``root`` (a folder or a list of files) decoded by Spark's ``image`` source, JPEG included.

    Columns: ``path, label, height, width, rgb``, with the same RGB layout as ``images.decode_images``
    and the files that ``scan_files`` lists. Files that cannot be decoded get NULL pixels, and so do JPEG
    files that are cut off, whose missing part the source would fill with gray; bytes after the image's
    end marker do no harm. The source percent-encodes ``origin``, so ``+`` is protected before decoding the path.
    Only the short list of empty and cut-off files is joined with the pixels, which are not shuffled for it.
    """
    from pixelfold.operators.images import cut_jpeg_udf

    stored = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    damage = stored.select(plain_path(F.col("path")).alias("key"), (F.col("length") == 0).alias("empty"), cut_jpeg_udf()("content").alias("cut")).filter("empty or cut")
    return _read_pixels(spark, root, glob, damage)


def _read_pixels(spark: SparkSession, root: str | list[str], glob: str, damage: DataFrame) -> DataFrame:
    """``read_images`` for files whose damage is known: ``key, empty, cut`` of the empty and cut-off ones."""
    from pixelfold.operators.images import jvm_to_rgb

    raw = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    path = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    img = raw.select(
        plain_path(path).alias("key"),
        F.col("image.height").alias("h"),
        F.col("image.width").alias("w"),
        F.col("image.nChannels").alias("c"),
        F.col("image.data").alias("data"),
    )
    damage = damage.checkpoint()
    damage = F.broadcast(damage) if damage.count() <= BROADCAST_ROWS else damage
    whole = img.join(damage, "key", "left").filter("empty is null or not empty")
    pixels = [F.when(F.col("cut").isNull(), F.col(c)).alias(c) for c in ("h", "w", "c", "data")]
    return jvm_to_rgb(whole.select(F.col("key").alias("path"), label_from_path("key").alias("label"), *pixels))


def is_jpeg(content: str) -> Column:
    """True for bytes that begin like a JPEG file."""
    return F.coalesce(F.startswith(content, F.lit(JPEG_START)), F.lit(False))


def plain_path(path: Column) -> Column:
    """The path with one slash after its scheme where no host is named, as both file sources can write it."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def decode_sample(sample: DataFrame) -> DataFrame:
    """Pixels of a sample of tree files: ``path, label, height, width, rgb``, NULL where a file is no whole image.

    ``sample`` holds ``path, label, content``. PNG and BMP bytes are decoded as they are. JPEG files are read
    once more from their paths, so they must still exist; the list of their paths passes through the driver,
    so this is meant for samples with a bound per label. Whole trees go through ``read_images``.
    """
    from pixelfold.operators.images import cut_jpeg_udf, decode_images

    columns = ["path", "label", "height", "width", "rgb"]
    decoded = decode_images(sample.filter(~is_jpeg("content"))).select(columns)
    jpeg = sample.filter(is_jpeg("content"))
    photos = [re.sub(r"([\\\[\]{}*?])", r"\\\1", row.path) for row in jpeg.select("path").collect()]
    if not photos:
        return decoded
    damage = jpeg.select(plain_path(F.col("path")).alias("key"), F.lit(False).alias("empty"), cut_jpeg_udf()("content").alias("cut")).filter("cut")
    return decoded.union(_read_pixels(sample.sparkSession, photos, "*", damage).select(columns))
