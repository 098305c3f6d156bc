"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages, and exact
deduplication runs before near-deduplication for the same reason. Each stage takes
``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
corpus directory. Every stage except the last only filters ``docs``, preserving all its columns.

The first stage drops rows with no id or no words, and the second drops duplicate rows.
Nulls in other columns are preserved. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import Folder, read_table
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.packing import pack_documents, with_checksums
from rollbook.llm.quality import drop_low_quality, fit_quality_model
from rollbook.session import build_session
from rollbook.storage.scratch import replace_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Fit a quality classifier on the unlabelled documents and drop those it rejects."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their ids."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args(argv)
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
