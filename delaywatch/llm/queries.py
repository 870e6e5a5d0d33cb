"""Each operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.llm.fill_in_middle import fill_in_middle, restored_text
from delaywatch.llm.id_files import read_token_files, write_token_files
from delaywatch.llm.line_duplicates import duplicate_lines
from delaywatch.llm.mixing import prose_quality, mix_sources
from delaywatch.llm.packing import pack_documents
from delaywatch.llm.page_text import extract_main_text
from delaywatch.llm.shingle_join import near_duplicate_documents
from delaywatch.llm.unigram_pieces import decode_pieces, encode_pieces
from delaywatch.llm.vector_duplicates import near_duplicate_vectors
from delaywatch.llm.vector_search import top_inner_products
from delaywatch.llm.word_languages import label_languages
from delaywatch.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of cosine 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.93)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share nine tenths of their 3-word n-grams."""
    return near_duplicate_documents(_table(spark, folder, "documents"), n=3, least_percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5).select(
        "query_id", "rank", "vec_id", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, one row per document with the checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0, path=path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_lines_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, with the first line that it repeats."""
    return duplicate_lines(_table(spark, folder, "documents"))


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded in pieces and decoded: numbers of pieces, and checksums of the ids and of the decoded text."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                          F.crc32("text").alias("text_crc32"))


def _remainder(column: str, n: int):
    """The CRC-32 of an id's digits modulo ``n``, which deals documents to folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    return label_languages(docs, docs.where(_remainder("doc_id", 5) != 0)).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents rearranged to fill in a middle part, with digests of the output and of the text restored from it."""
    rows = fill_in_middle(_table(spark, folder, "documents"), seed=42, percent=50, spm_percent=80)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents"), [5, 2, 1], quality=prose_quality(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
