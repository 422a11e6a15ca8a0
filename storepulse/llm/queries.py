"""Whole-table jobs over a folder of source tables; each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (byte_bpe, decontamination, lexical_search, line_dedup, main_text, near_duplicates, passages, similar_vectors, suffix_tree,
                            token_alignment, token_automaton, toxicity, warc)
from storepulse.plans.tables import work_dir
from storepulse.sources.catalog import source_path


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of the text that stays."""
    docs = table(spark, source_dir, "documents")
    cleaned = line_dedup.clean_lines(docs, line_dedup.build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_level_tokens(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of what they decode to."""
    tokens = byte_bpe.read_ranks(ranks_path or byte_bpe.default_ranks_path())
    return byte_bpe.token_digests(byte_bpe.encode_texts(table(spark, source_dir, "documents"), tokens, decode=True))


def _held_out(column: str, folds: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(column).cast("string")) % folds == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, a toxicity score and verdict by a model that learned from four fifths of the labels."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~_held_out("doc_id", 5))))
    return scored.select("doc_id", F.coalesce(_held_out("doc_id", 5), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items these are."""
    index = decontamination.build_index(table(spark, source_dir, "documents"))
    found = decontamination.find_items(index, table(spark, source_dir, "benchmark"))
    n_hit = decontamination.words_in_spans(F.col("spans"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its group of near-duplicates by three-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def web_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC files, read these back, and tell each page's payload and the page it repeats."""
    path = work_dir(spark, "archive")
    warc.write_archives(table(spark, source_dir, "pages"), path)
    found = warc.payload_digests(warc.read_records(spark, path))
    return found.select(warc.id_of("urn").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), warc.id_of("refers_to").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding, how many others have a cosine of 0.95 or more with it, its group, and whether it is the one to keep."""
    groups = similar_vectors.similar_vectors(table(spark, source_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per web page, the text of its article and how many characters it has."""
    return main_text.extract_main_text(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its log10 probability by a suffix tree and by single words, learned from nine tenths of the documents."""
    held_out = F.coalesce(_held_out("doc_id", 10), F.lit(False))
    return suffix_tree.score_texts(table(spark, source_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, their groups and where the passages stand."""
    return passages.repeated_passages(table(spark, source_dir, "documents"))


def word_end_tokens(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document, its number of tokens in a vocabulary with word ends, and digests of its ids and of what they decode to."""
    settings = token_automaton.read_tokenizer(tokenizer_path or token_automaton.default_tokenizer_path())
    return token_automaton.token_digests(token_automaton.encode_texts(table(spark, source_dir, "documents"), settings, decode=True))


def ranked_documents(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per benchmark item, the documents that match its words best."""
    return lexical_search.best_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), top)


def tokenizer_alignment(spark: SparkSession, source_dir: str, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers overlap, and how common its pairs of ids are in all documents."""
    paths = token_alignment.default_paths()
    with open(byte_level_path or paths[0], encoding="utf-8") as settings, open(pieces_path or paths[1], "rb") as model:
        return token_alignment.align_tokens(table(spark, source_dir, "documents"), settings.read(), model.read())
