"""Jobs over a table folder, each applying one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (context_tree, decontamination, direct_codes, language_id, near_duplicates, packing,
                           personal_data, prefix_trie, quality_rules, secret_scan, sharding, source_divergence, spans,
                           url_rules)
from touchline.session import new_work_dir, pinned
from touchline.sources.tables import table_path

SHARDS = 24


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    column = F.col("spans")
    return found.select(
        "doc_id", *[spans.count_base(column, kind).alias(f"n_{kind}") for kind in kinds],
        spans.base_digest(column).alias("base_sha256"), spans.joined(column).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds keys, passwords and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    return _span_report(found, ("assign", "access", "hex"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their place in a training sequence of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the quality rules."""
    m = F.col("_m")
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[m[name].alias(name) for name in measured],
        F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    out = language_id.held_out()
    dictionaries = language_id.learn_dictionaries(documents.where(~out))
    found = language_id.identify_languages(documents, dictionaries)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "accepted")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of equal row counts that each match the mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS, carry={
        "size": (F.octet_length(text) + 8).cast("bigint"), "text_crc32": F.crc32(text.cast("binary"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file and report each from what was read back."""
    path = new_work_dir(spark, "tokens")
    direct_codes.write_token_files(read_table(spark, tables_dir, "documents"), path)
    return direct_codes.read_documents(direct_codes.read_segments(spark, path))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how it was changed."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return _span_report(found, ("email", "ip", "card", "phone"))


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence.audit_sources(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, by checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = context_tree.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt so that families of five open alike."""
    turns = pinned(prefix_trie.ordered_turns(read_table(spark, tables_dir, "conversations")))
    return prefix_trie.prefix_trie(*prefix_trie.rebuild_openings(turns))
