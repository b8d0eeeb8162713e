"""Prepare a training corpus: five stages over the documents table, each stored before the next one starts.

``run(spark, tables_dir)`` applies them and returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.line_dedup import without_repeated_lines
from voxtally.llm.mixing import mixed_documents
from voxtally.llm.near_dedup import near_duplicate_documents
from voxtally.llm.queries import in_known_language, tokenizer_file
from voxtally.llm.word_pieces import encode_and_decode
from voxtally.session import bounded_broadcast, checkpointed, run_folder
from voxtally.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the text model knows."""
    return in_known_language(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones; those with nothing left go."""
    rest = without_repeated_lines(docs, removed="_removed").filter("_removed = 0 or trim(text) != ''")
    length = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return rest.withColumns(length).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group."""
    others = checkpointed(near_duplicate_documents(docs).filter(~F.col("kept")).select("doc_id").distinct())
    return docs.join(bounded_broadcast(others, 1_000_000), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return (mixed_documents(docs).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus with its SentencePiece ids and the texts that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return encode_and_decode(docs, model).drop("text")


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet folder that the next stage reads."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
