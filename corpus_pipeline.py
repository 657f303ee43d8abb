"""Build training sequences from raw documents: filter by language, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last return input rows unmodified, including any extra columns, and every stage returns
an empty DataFrame for empty input. Texts are processed in full, regardless of length.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import (
    use_small_batches,
    repartition_small_input,
    checkpoint_to_parquet,
    write_parquet,
)
from cupel.llm.documents import deduplicate_by_id, exclude_ids, exclude_texts
from cupel.llm.exact_dedup import deduplicate
from cupel.llm.jaccard import JoinSettings, find_similarity_groups
from cupel.llm.language_id import train_language_model
from cupel.llm.mixing import compute_document_sizes
from cupel.llm.queries import build_production_mix, build_production_pieces, read_table
from cupel.session import build_session, local_session
from cupel.sources import filesystem


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a language classifier trained on ``lang`` is likely to misclassify.

    Texts that are null, empty or contain no letters are dropped. Documents with a null ``lang`` or
    ID are still classified by their text, and duplicate rows are kept or dropped together. If no
    row has a language label, the result is empty.
    """
    with use_small_batches(spark):
        prediction = train_language_model(docs).identify("text")
    return exclude_texts(repartition_small_input(docs), prediction["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates by text, keeping the largest ID. Null text is treated as empty.

    Rows with a null ID are dropped, and only one row per ID is considered.
    """
    with use_small_batches(spark):
        return exclude_ids(docs, deduplicate(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts
    with no words are always kept. IDs are handled as in ``drop_exact_copies``.
    """
    components_df = find_similarity_groups(
        docs, JoinSettings(shingle_words=5, threshold=0.8)
    )
    return exclude_ids(docs, components_df.where("doc_id != component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights, returning each at most twice.

    A null source is treated as its own source. IDs are handled as in ``drop_exact_copies``.
    """
    deduplicated_df = deduplicate_by_id(docs, "text")
    with use_small_batches(spark):
        return build_production_mix(compute_document_sizes(deduplicated_df)).rows_of(
            deduplicated_df
        )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. See ``pack_documents`` for the output."""
    pieces_df = build_production_pieces(docs)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_pending_stages(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run the stages not yet completed in ``folder`` and return the output of every stage.

    Each attempt writes to a unique directory and records its name in the ``<stage>.done`` marker
    on success. An interrupted run therefore loses only the stage in progress, and nothing is
    overwritten. Completed stages do not pick up later changes to ``documents``, so use a new
    directory for a new corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        marker_path = f"{folder}/{name}.done"
        if not (attempt_dir := filesystem.read_marker(spark, marker_path)):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            write_parquet(stage(spark, docs, sf_dir), f"{folder}/{attempt_dir}")
            filesystem.write_line(spark, marker_path, attempt_dir)
        docs = results[name] = spark.read.parquet(
            filesystem.literal(f"{folder}/{attempt_dir}")
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the row count of each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="for the stages' results"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run in this one process"
    )
    options = parser.parse_args(arguments)
    spark = local_session(options.local) if options.local else build_session()
    for name, df in run_pending_stages(spark, options.data, options.output).items():
        print(f"{name:16}{df.count():>16,}")


if __name__ == "__main__":
    main()
