"""Queries that run each operator over a full table in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import token_counts
from ridelake.llm.corpus import in_fold, read_table
from ridelake.llm.packing import chunk_documents, pack_pieces
from ridelake.llm.piece_sampling import sample_pieces
from ridelake.llm.quality_classifier import fit_quality_model, score_quality
from ridelake.llm.quality_rules import BASE_COUNTS, apply_quality_rules, measure
from ridelake.llm.sharding import assign_shards, shard_names, write_shards
from ridelake.llm.simhash import near_duplicate_groups
from ridelake.llm.token_store import TokenStore
from ridelake.llm.tokenizing import resolve_tokenizer_path
from ridelake.llm.toxicity import (
    REJECTION_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from ridelake.llm.vector_search import PivotIndex, quantise
from ridelake.workspace import new_output_path

# (number of id-based folds, held-out fold). Held-out labels are excluded from training and reserved for evaluation.
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (4, 2)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled ``piece_ids``, piece count and ``lossless`` round-trip flag."""
    sampled_df = sample_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return sampled_df.selectExpr(
        "doc_id", "piece_ids", "array_size(piece_ids) AS n_pieces", "lossless"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality ``score``; ``predicted`` is 1 for scores of at least 0.5."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLD_OUT)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, 0.5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal ``fingerprint`` and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality rule results and Mahalanobis ``distance`` from its group."""
    results_df = apply_quality_rules(
        measure(read_table(spark, data_dir, "documents")).drop("text")
    )
    return results_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity ``score``; ``predicted`` is 1 for scores of at least 0.3."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scored_df, in_fold(*TOXICITY_HOLD_OUT), REJECTION_THRESHOLD
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append end token id 1, and split it into pieces of at most 4,096 tokens."""
    return chunk_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in a 4,096-token sequence, with a checksum of its token ids."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and checksum."""
    token_store = TokenStore(spark, store_dir or new_output_path(spark, "tokens"))
    token_store.write(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    index = PivotIndex.build(quantise(read_table(spark, data_dir, "embeddings")))
    return index.top_k(index.entries.filter("vec_id % 50 = 0"), k=5)


def token_totals(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Commit counts to a ledger and return document and token totals by source, language and tokenizer version.

    Estimates are committed first so that readers have totals while tokenization runs, and are then
    updated to the exact counts. Rerunning against the same ledger is idempotent.
    """
    docs = read_table(spark, data_dir, "documents")
    ledger = token_counts.TokenLedger(
        spark, ledger_dir or new_output_path(spark, "token-ledger")
    )
    estimated_counts = token_counts.estimate_tokens(docs)
    exact_counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    ledger.commit(
        f"estimates of {data_dir}", token_counts.insert_deltas(estimated_counts)
    )
    ledger.commit(
        f"counts of {data_dir}",
        token_counts.update_deltas(estimated_counts, exact_counts),
    )
    return ledger.totals()


def sharded_documents(
    spark: SparkSession, data_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards, and read them back with their ``slot`` and ``shard``."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), shard_names(64)
    )
    return write_shards(sharded_df, shards_dir or new_output_path(spark, "shards"))


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
