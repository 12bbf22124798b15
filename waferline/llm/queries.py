"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..session import shared_path
from .embeddings import embedding_groups
from .exact import exact_duplicates
from .grammar import read_token_files, write_token_files
from .lines import clean_lines
from .packing import pack, token_pieces
from .quality import score_quality, train_quality
from .sentencepieces import decode_pieces, encode_with_dropout
from .sharding import hilbert_shards
from .simhash import simhash_groups
from .substrings import remove_repeated_windows
from .suffixes import remove_repeated_bytes


def simhash_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash: shingles of 3 words, up to 3 bits apart."""
    return simhash_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays and the size of their group."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 13-word windows that earlier documents contain, as digests."""
    cut = remove_repeated_windows(read_table(spark, folder, "documents"), window_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


# The columns of ``documents`` that describe a page rather than its text.
PAGE_METADATA = ["lang", "source", "n_chars"]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"), PAGE_METADATA)
    return score_quality(docs, model).drop("text", *PAGE_METADATA)


def token_files_read_back(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as compressed files and return what the files hold."""
    path = f"{shared_path(spark, 'token_files', folder)}/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), path)
    back = read_token_files(spark, path)
    return back.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def hilbert_shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, near each other in language, source and length."""
    text = F.coalesce("text", F.lit(""))
    return hilbert_shards(read_table(spark, folder, "documents"), PAGE_METADATA, shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return embedding_groups(read_table(spark, folder, "embeddings"), least_cosine=0.95)


def dropout_encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents with a tenth of the merges skipped, and whether they decode to the text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    back = decode_pieces(encode_with_dropout(docs, model, dropout=0.1), model)
    return back.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("lossless")
    )


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 50-byte strings that earlier documents contain, as digests."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition counts of all documents, and whether they are kept after line cleaning."""
    return clean_lines(read_table(spark, folder, "documents")).drop("text", "clean_text", *PAGE_METADATA)
