"""From raw documents to packed training sequences.

Each stage reads what the one before kept, written as Parquet: documents without any
letters go, then exact copies, then all but one document of each group of near copies; what is
left is packed into sequences of 4,096 tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import exact_duplicates, language_mixture, near_duplicates, sequence_packing
from staylens.llm.common import read_source, temporary_tables, tokenizer_file, written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language; documents without any letters go.

    Languages are learnt from the labelled documents.  If there are none, ``lang`` stays as it is.
    """
    _for_long_texts(spark)
    model = language_mixture.train_languages(docs.where(F.col("lang") != language_mixture.UNKNOWN))
    if not model.languages:
        return docs.where(language_mixture.has_letters("text"))
    name = _free_name(docs, "detected")
    found = language_mixture.with_languages(docs, model, name=name)
    return (found.where(F.col(f"{name}.lang") != language_mixture.UNKNOWN)
            .withColumn("lang", F.col(f"{name}.lang")).select(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those that are equal but for white space."""
    return _without(docs, lambda numbered, row: exact_duplicates.exact_groups(numbered, row_col=row)
                    .withColumnRenamed("row", row))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles."""
    def groups(numbered: DataFrame, row: str) -> DataFrame:
        ids = numbered.select(F.struct("doc_id", F.col(row).alias("row")).alias("id"), "text")
        return near_duplicates.near_groups(ids, id_col="id").select(F.col("id.row").alias(row), "kept")

    return _without(docs, groups)


def _for_long_texts(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time; Spark's 10,000 can take hundreds of MB on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _free_name(docs: DataFrame, name: str) -> str:
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _without(docs: DataFrame, groups: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Leave out the rows that ``groups`` doesn't keep.

    Rows are told apart by a number, as ids may repeat.  Numbers are stored, since another scan may
    split the files in another way.  So is the list of rows that go: Spark then knows its size and can
    leave the texts in place, and the tables that led to it can be removed.
    """
    _for_long_texts(docs.sparkSession)
    row = _free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    with temporary_tables(docs.sparkSession):
        dropped = written(groups(numbered, row).where("not kept").select(row), "dropped", lasting=True)
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    _for_long_texts(spark)
    return sequence_packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
