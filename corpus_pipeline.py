"""Prepare a corpus for training: filter by language, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Columns not in
the `documents` schema pass through, empty input yields empty output, and texts are processed in
full. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline import files
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.frames import eager_shuffle_cleanup
from emberline.llm.language import fit_languages, keep_languages
from emberline.llm.mixing import mix_sources, cyclic_weights
from emberline.llm.queries import MIX_REPEATS, MIX_SHARE, MIX_WEIGHTS
from emberline.llm.simhash import drop_near_duplicates
from emberline.llm.suffixes import drop_repeated_passages
from emberline.llm.tables import load, configure_text_batch_size
from emberline.session import build_session
from emberline.sinks.writing import write_if_absent
from emberline.workspace import new_scratch_path, scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that are at least half in one language learned from `lang`. Drop null texts."""
    configure_text_batch_size(spark)
    return keep_languages(docs, fit_languages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50+ words, and drop texts left empty."""
    return drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item of the benchmark in `sf_dir`. Keep null texts."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the standard source mix, numbering copies in `copy`."""
    return mix_sources(docs, cyclic_weights(MIX_WEIGHTS), MIX_SHARE, MIX_REPEATS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Results go to the shared scratch directory, and each is deleted once the next stage completes.
    """
    docs = load(spark, sf_dir, "documents")
    stage_paths = []
    for name, stage in STAGES:
        stage_paths.append(new_scratch_path(spark, name))
        docs = _load_or_run_stage(stage, docs, sf_dir, stage_paths[-1])
        if len(stage_paths) > 1:
            files.remove_owned_path(spark, stage_paths[-2])
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint every stage in `output` and return the results by stage name.

    After a failure, rerunning with the same `output` resumes from the first incomplete stage.
    """
    docs = load(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = _load_or_run_stage(
            stage, docs, sf_dir, f"{output}/{name}"
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    configure_text_batch_size(spark)
    for name, df in run_with_checkpoints(spark, args.data, args.output).items():
        print(f"{name}: {df.count()} rows")


def _load_or_run_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, path: str
) -> DataFrame:
    """Read the table at `path`. If it is missing, first run `stage` and write it atomically."""
    spark = docs.sparkSession
    if not files.exists(spark, path):
        with scratch(spark), eager_shuffle_cleanup(spark):
            write_if_absent(stage(spark, docs, sf_dir), path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    main()
