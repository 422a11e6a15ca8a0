"""From raw documents to training tokens.

STAGES are applied in order. Each takes (spark, docs, source_dir), works on
all documents that the one before it kept, and returns the columns of docs
(the last one the token ids). run() stores what each stage returns and gives
the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from storepulse.llm.queries import table
from storepulse.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below 0.5; the model learns from the labels of source_dir. Null and empty texts stay."""
    model = toxicity.fit(docs, table(spark, source_dir, "labels"))
    return docs.where(toxicity.score_column(docs, model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents without the lines that three or more share, save in the last of these; a null text becomes an empty one."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cleaned = line_dedup.clean_lines(docs, line_dedup.build_index(docs), keep=others)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(*(changed.get(c, F.col(f"kept.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; of rows with the same id, one.

    Texts without words are duplicates of nothing. Rows without an id stay.
    """
    groups = stored(near_duplicates.near_duplicate_groups(docs), "groups").where("doc_id is not null")
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no window of ten words of any benchmark item. Rows without an id stay."""
    found = decontamination.find_items(decontamination.build_index(docs), table(spark, source_dir, "benchmark"))
    leaked = stored(found.where(F.size("items") > 0).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every text."""
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of source_dir."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
