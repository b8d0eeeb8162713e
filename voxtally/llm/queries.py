"""Jobs over a tables folder: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.centroid_clusters import centroid_clusters
from voxtally.llm.chat import perspectives
from voxtally.llm.language_id import UNKNOWN, identify_languages, train_trigrams
from voxtally.llm.line_dedup import without_repeated_lines
from voxtally.llm.mixing import mixed_documents
from voxtally.llm.near_dedup import near_duplicate_documents
from voxtally.llm.token_files import read_token_files, write_token_files
from voxtally.llm.toxicity import learn_lexicon, toxicity
from voxtally.llm.vector_dedup import near_duplicate_vectors
from voxtally.llm.vector_search import top_inner_products
from voxtally.llm.web_archive import http_parts, read_arc, read_warc, to_warc, write_warc
from voxtally.llm.whitening import whitened_vectors
from voxtally.llm.word_pieces import encode_and_decode
from voxtally.session import bounded_broadcast, checkpointed, run_folder
from voxtally.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with the same label and a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_token_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to packed files, and list each document as read back from them."""
    path = out_dir or run_folder(spark, "document_token_files")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixed_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines of passages that stand in an earlier one."""
    return without_repeated_lines(_table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_documents(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page from its text, markup and address; the text model learns from documents."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    languages, trigrams = train_trigrams(_table(spark, tables_dir, "documents"), "text", "lang")
    found = identify_languages(
        _table(spark, tables_dir, "pages"), text, F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1),
        [F.regexp_extract(host, r"([^.]+)$", 1), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), host], languages, trigrams)
    return found.select("page_id", "url", "language.name", "language.probability", "language.evidence")


def converted_archives(spark: SparkSession, archives: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Convert ARC files to WARC, write them, and list each record as read back.

    The records' HTTP headers hold the page number as ``X-Page-Id``; of equal
    payloads the one with the largest number is stored.
    """
    page = lambda headers: F.regexp_extract(headers, r"(?m)^X-Page-Id: (-?\d+)", 1).try_cast("long")
    path = out_dir or run_folder(spark, "converted_archives")
    write_warc(to_warc(read_arc(archives), page(http_parts()[0])), path)
    headers, payload = http_parts()
    written = checkpointed(read_warc(spark, path).select(
        page(headers).alias("page_id"), "id", "refers_to", "type", "digest", F.length(payload).cast("long").alias("bytes")))
    found = lambda rows, size, holder: rows.select(
        "page_id", F.col(size).alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), holder.alias("refers_to"))
    revisits, stored = written.filter("type = 'revisit'"), written.filter("type != 'revisit'")
    # Only records that others name are joined; equal captures share an id.
    named = checkpointed(stored.join(revisits.select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi").groupBy("id")
                         .agg(F.max("page_id").alias("stored_page"), F.max("bytes").alias("stored_bytes"))
                         .withColumnRenamed("id", "refers_to"))
    return found(stored, "bytes", F.lit(None).cast("long")).unionByName(
        found(revisits.join(bounded_broadcast(named), "refers_to", "left"), "stored_bytes", F.col("stored_page")))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants would learn it."""
    return perspectives(_table(spark, tables_dir, "conversations"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 40 clusters after five rounds, with distances in whole numbers."""
    return centroid_clusters(_table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; a third of the labels, by document number, is held out to judge the scores."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = learn_lexicon(documents, labels.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their first 32 principal axes, each with variance one."""
    return whitened_vectors(_table(spark, tables_dir, "embeddings"))


def in_known_language(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """``documents`` whose language is a known one with a probability of ``least`` or more.

    ``lang`` is what a document declares and ``source`` where it comes from.
    Documents without letters have no language.
    """
    languages, trigrams = train_trigrams(documents, "text", "lang")
    found = identify_languages(documents, F.col("text"), F.col("lang"), [F.col("source")], languages, trigrams, out="_language")
    known = F.col("_language.evidence") & (F.col("_language.name") != UNKNOWN) & (F.col("_language.probability") >= least)
    return found.filter(known).drop("_language")
