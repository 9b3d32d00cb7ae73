"""Reading documents and keeping intermediate tables for the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.sources.store import remove_written, store_root, write_new
from macropanel.sources.tables import read_table

# Folders of the tables that `stored` has written and nothing has removed yet.
_work_tables: list[str] = []

# ASCII white space other than the blank.
SPACES = "\t\n\v\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents, untouched."""
    return read_table(spark, data_dir, "documents")


def text_of(column: str = "text") -> Column:
    """The whole text, with null as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of the id's decimal digits modulo ``divisor``; a null id counts as no digits.

    It splits documents into training and held-out rows the same way at any
    size and in any order.
    """
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def words_of(text: Column) -> Column:
    """Array of the text's words in order: runs of characters other than ASCII white space.

    Splitting at a plain blank is several times faster than at a pattern.
    """
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_of(text: Column, characters: str) -> Column:
    """How often any of the ASCII ``characters`` occurs in the text."""
    size = F.octet_length(text)
    return sum((size - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    Cuts the lineage in storage that every executor can reach, so a lost
    executor costs no earlier stage.  Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{store_root(spark)}/text-work/{name}-{uuid.uuid4().hex}"
    write_new(df, path)
    _work_tables.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_work_tables(spark: SparkSession) -> None:
    """Removes all tables that :func:`stored` has written so far.

    Results of text operators read from them, so call this only once those
    results have been written or are no longer needed.
    """
    remove_written(spark, _work_tables)
    _work_tables.clear()
