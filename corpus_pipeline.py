"""From landed documents to token ids: filter, deduplicate, mix and encode.

Each stage takes and returns whole documents; its result is written before
the next one reads it, so a lost executor repeats one stage at most.  A stage
begins by removing the work tables of those before it, so write its result
before calling the next.

In every stage, a null text counts as an empty one, rows may repeat, lack ids or
have further columns of any name, and an empty table gives an empty one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.frames import documents, drop_work_tables
from macropanel.llm.mixing import LANGUAGE_TARGETS, mix_domains
from macropanel.llm.near_duplicates import drop_near_duplicates
from macropanel.llm.pieces import encode_texts
from macropanel.llm.quality_ranking import rank_documents, training_labels
from macropanel.llm.quality_rules import good_labels, judge_documents
from macropanel.operators.reshape import column_names
from macropanel.sources.store import remove_written, store_root, write_new


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """All columns as one, ``row``, beside those an operator reads, so that no names clash."""
    return docs.select(F.struct("*").alias("row"), *columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that break a quality rule.

    Empty and very short texts break the fixed rule.  Documents without ``lang``
    are judged by cutoffs of their own.
    """
    drop_work_tables(spark)
    judged = judge_documents(_packed(docs, "doc_id", "lang", "text"), good_labels(spark, data_dir), ["row"])
    return judged.filter("kept").select("row.*")


def apply_quality_ranking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that rank below the quality threshold.

    Equal texts have equal scores, so copies stay or go together.
    """
    drop_work_tables(spark)
    ranked = rank_documents(_packed(docs, "doc_id", "text"), training_labels(spark, data_dir), ["doc_id", "row"])
    return ranked.filter("predicted = 1").select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates: the one with the smallest ``doc_id``.

    Empty texts are copies of each other.  A row without ``doc_id`` stays only
    where no other of its class has one.
    """
    drop_work_tables(spark)
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of languages short of their target share; every document stays at least once.

    Empty texts hold no tokens and stay once or as often as their language asks.
    """
    drop_work_tables(spark)
    mixed = mix_domains(_packed(docs, "lang", "text"), "lang", LANGUAGE_TARGETS, ["row"], lowest=1.0)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each document; an empty text has none.

    Where the documents already have a column of such a name, the new one gets a number.
    """
    drop_work_tables(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(_packed(docs, "text"), model, ["row"])
    added = encoded.columns[1:]
    return encoded.select("row.*", *[F.col(c).alias(name) for c, name in zip(added, column_names(added, docs.columns))])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality ranking", apply_quality_ranking),
    ("near-duplicates", remove_near_duplicates),
    ("language mix", mix_languages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the landed documents.

    Only the result stays; the tables between stages are removed on the way.
    """
    docs, folder = documents(spark, data_dir), f"{store_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        write_new(stage(spark, docs, data_dir), f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
        remove_written(spark, [f"{folder}/{n - 1}"])
    drop_work_tables(spark)
    return docs
