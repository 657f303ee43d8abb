"""Jobs that run the corpus operators with production settings on the tables in a data folder.

Each job returns a compact report, with lengths and checksums in place of texts, token ids and
retained bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import repartition_small_input
from cupel.llm import (
    exact_dedup,
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    repeats,
    sharding,
)
from cupel.llm.documents import deduplicate_by_id, get_texts_by_id
from cupel.llm.language_id import train_language_model
from cupel.llm.license_templates import BASE_NAMES, TEMPLATES
from cupel.llm.toxicity import train_toxicity_model
from cupel.operators.joins import lookup_join
from cupel.sources.inputs import table_path

N_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
N_NEIGHBOURS = 20
QUERY_EVERY = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from a data folder."""
    return spark.read.parquet(table_path(folder, name))


def build_production_mix(sizes: DataFrame) -> mixing.Mix:
    """Build a mix of 1.5x the corpus size, cycling source weights 5, 2, 1, in up to two epochs."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.mix_sources(sizes, weights, BUDGET_SHARE, MAX_EPOCHS)


def build_production_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack 2048-token sequences. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(
        repartition_small_input(documents),
        tokenizer_file,
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    documents = get_texts_by_id(read_table(spark, folder, "documents"))
    text = F.col("text")
    assignments = sharding.assign_shards(
        documents, N_SHARDS, F.octet_length(text) + 1, F.xxhash64(text)
    )
    checksums = documents.select(
        "doc_id", F.crc32(text.cast("binary")).alias("text_crc32")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.join(checksums, "doc_id").select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents with their lexical neighbours and report each piece's sequence and offset."""
    pieces = build_production_pieces(read_table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~_is_held_out()))
    return (
        repartition_small_input(documents)
        .select("doc_id", _is_held_out(), model.identify("text").alias("verdict"))
        .select("doc_id", "held_out", "verdict.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    sizes = deduplicate_by_id(
        mixing.compute_document_sizes(
            repartition_small_input(read_table(spark, folder, "documents"))
        )
    )
    mix = build_production_mix(sizes)
    sampled_sizes = mix.schedule.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    report = lookup_join(sizes, mix.targets, ["source"]).join(
        sampled_sizes, "doc_id", "left"
    )
    return report.select("doc_id", "size", "source_size", "target", "taken").fillna(
        {"taken": 0}
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    dedup_results = exact_dedup.deduplicate(
        read_table(spark, folder, "documents"), n_steps=2
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using a Jaccard threshold of 0.9 on three-word shingles."""
    settings = jaccard.JoinSettings(shingle_words=3, threshold=0.9)
    return jaccard.find_similarity_groups(
        read_table(spark, folder, "documents"), settings
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and where the three base names occur."""
    scanned = licenses.scan_licenses(
        repartition_small_input(read_table(spark, folder, "documents"))
    )
    base_indices = [TEMPLATES.index(name) for name in BASE_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_indices)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, folder, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = model.classify(repartition_small_input(documents))
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "flagged"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing repeated substrings of 200+ bytes."""
    cleaned = repeats.remove_repeats(
        repartition_small_input(read_table(spark, folder, "documents"))
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )
