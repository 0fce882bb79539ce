"""A corpus made ready for training: from the ``documents`` table to token ids.

Every stage is a function (spark, docs, tables_dir) -> DataFrame.  ``run`` writes the
result of each as Parquet under ``spark.checkpoint.dir`` and reads it again for the next,
so a lost executor never repeats more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventana.llm.bpe import encode_documents, load_tokenizer, tokenizer_file
from ventana.llm.language_id import fit_language_model, identify_languages
from ventana.llm.line_dedup import drop_repeated_lines
from ventana.llm.mixing import mix_sources
from ventana.llm.ngram_join import near_duplicate_documents
from ventana.session import work_dir
from ventana.sources.tables import read_table


def _joined(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``found``, which has one row for each ``__doc_id``."""
    return docs.join(found, F.col("doc_id").cast("long") == F.col("__doc_id"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages of the labelled ones; rows without text, letters or an id go."""
    found = identify_languages(docs, fit_language_model(docs))
    gone = found.where("rejected").select(F.col("doc_id").alias("__doc_id")).distinct()
    return docs.where("doc_id IS NOT NULL").join(gone, F.col("doc_id").cast("long") == F.col("__doc_id"), "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those with nothing left go."""
    return drop_repeated_lines(docs).where("trim(text) != ''").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = near_duplicate_documents(docs).where("doc_id = component_id")
    return _joined(docs, groups.select(F.col("doc_id").alias("__doc_id")).distinct()).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes them: a source above its weight loses some, others repeat.

    A document taken in part is kept with that chance (by a hash of its id), so that long
    documents keep their share.
    """
    mix = mix_sources(docs).where("size > 0")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    mix = mix.select(F.col("doc_id").alias("__doc_id"), copies.alias("__copies")).where("__copies > 0").dropDuplicates(["__doc_id"])
    return _joined(docs, mix).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text that the mix holds."""
    return encode_documents(docs, load_tokenizer(tokenizer_file())).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
