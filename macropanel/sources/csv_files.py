"""Landed CSV releases and folders of release files.

Provider CSVs have quirks that Spark's defaults mishandle: files that order
their columns differently, two header names that differ only in case
(``SUBJECT`` and ``Subject``), period labels such as ``2020-01`` that schema
inference turns into timestamps, doubled quotes inside quoted fields, and the
two-letter country code ``NA``, which must stay text.  So files are read by
position as text, with ``escape='"'`` and no null marker other than an empty
field, and every file's own header says which position holds which column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.executor_code import ship_by_value
from macropanel.functions.text import file_stem, split_parts

# Columns a file may have before and between those that are read.
MAX_COLUMNS = 32


def _read_by_position(spark: SparkSession, path: str, width: int) -> DataFrame:
    """All lines of all files, headers included, as text columns ``_0``, ``_1`` and so on.

    With ``multiLine``, quoted line breaks are kept and each file is read whole
    and in order by one task.
    """
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(width)])
    options = {"header": False, "escape": '"', "multiLine": True, "recursiveFileLookup": True}
    return spark.read.schema(schema).options(**options).csv(path)


def header_names(spark: SparkSession, path: str) -> dict[str, str]:
    """A column name for each header name of the first file under ``path``.

    Names that repeat when case is ignored get a ``__2``, ``__3`` suffix, since
    Spark resolves column names without case.
    """
    first = _read_by_position(spark, path, MAX_COLUMNS).first()
    names, seen = {}, {}
    for header in first or []:
        if header is not None:
            k = header.lower()
            seen[k] = seen.get(k, 0) + 1
            names[header if seen[k] == 1 else f"{header}__{seen[k]}"] = header
    return names


def find_columns(header: list[str | None], wanted: list[str]) -> list[int]:
    """Positions of the ``wanted`` names in a header: by exact name, else by the name in other case."""
    exact = {name: i for i, name in reversed(list(enumerate(header)))}
    folded = {name.lower(): i for i, name in reversed(list(enumerate(header))) if name is not None}
    places = [exact.get(name, folded.get(name.lower())) for name in wanted]
    if None in places:
        raise ValueError(f"no column {wanted[places.index(None)]!r} in the header {[h for h in header if h is not None]}")
    return places


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] | list[str] | None = None,
    file_column: str | None = None,
    width: int = MAX_COLUMNS,
) -> DataFrame:
    """Reads CSV files as text columns, each file by its own header.

    ``columns`` maps the result's columns to header names; files may order them
    differently and carry others, which are ignored.  Without ``columns``, those
    of the first file are read.  A file that lacks one of them among its first
    ``width`` fails the job.  Only an empty field is null; text keeps its white
    space and line breaks, but where lines end in CR LF, a break inside a field
    becomes LF.  ``file_column`` adds the path of each line's file.
    """
    if columns is None:
        columns = header_names(spark, path)
    elif not isinstance(columns, dict):
        columns = {name: name for name in columns}
    wanted = list(columns.values())
    names = [*columns, *([file_column] if file_column else [])]

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, []
        for batch in batches:
            files = batch.column(width).dictionary_encode()
            numbers = files.indices.to_numpy()
            starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
            for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)]):
                file = files.dictionary[int(numbers[first])].as_py()
                if file != current:  # a file's first line is its header
                    header = [batch.column(i)[first].as_py() for i in range(width)]
                    try:
                        current, places = file, find_columns(header, wanted)
                    except ValueError as error:
                        raise ValueError(f"{file}: {error}") from None
                    first += 1
                lines = batch.slice(first, last - first)
                kept = [lines.column(i) for i in places] + ([lines.column(width)] if file_column else [])
                yield pa.RecordBatch.from_arrays(kept, names)

    lines = _read_by_position(spark, path, width).select("*", F.col("_metadata.file_path"))
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return lines.mapInArrow(by_header, schema).select(
        *[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names]
    )


def file_listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Paths of the files in a folder matching a glob, as a distributed listing.

    Only the ``path`` column is selected, so file contents are not read.
    Zero-length files are not listed.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path")
    )


def latest_file_scan(
    spark: SparkSession, folder: str, pattern: str = "*.csv", columns: list[str] | None = None
) -> DataFrame:
    """Reads only the latest release file of a folder: the greatest file name."""
    latest = file_listing(spark, folder, pattern).agg(F.max("path").alias("p")).collect()[0]["p"]
    if latest is None:
        raise FileNotFoundError(f"no file matching {pattern!r} in {folder}")
    return csv_scan(spark, latest, columns)


def file_catalog(
    spark: SparkSession, folder: str, pattern: str = "*.xlsx", sep: str = ",", n_parts: int = 3
) -> DataFrame:
    """File stems of a folder and the first ``n_parts`` pieces of each stem."""
    suffix = pattern[1:] if pattern.startswith("*") else ""
    stems = file_listing(spark, folder, pattern).select(
        file_stem(F.regexp_replace("path", r"^.*/", ""), suffix=suffix).alias("dataset")
    ).distinct()
    parts = split_parts("dataset", sep, n_parts)
    return stems.select("dataset", *[p.alias(f"part_{i}") for i, p in enumerate(parts)])


def csv_sink(df: DataFrame, path: str) -> None:
    """Writes CSV files with a header and no index column."""
    df.write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


ship_by_value(__name__)
