"""Convert raw documents to packed training sequences: `python corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER`."""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from drainfeed import build_session
from drainfeed.llm.outputs import write_once
from drainfeed.llm.packing import vocabulary_digest
from drainfeed.llm.queries import load_corpus_table
from drainfeed.llm.stages import (
    drop_contaminated,
    drop_low_quality,
    drop_near_duplicates,
    mix_to_weights,
    pack_sequences,
)
from drainfeed.sources.folders import Folder, create_scratch_folder
from drainfeed.sources.tables import Tables

STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage writes a Parquet folder under `output_dir` (a scratch folder by default), which the next stage
    reads. Folders are committed atomically, so an interrupted run resumes after its last completed stage.
    Existing output with a different input fingerprint is rejected, and each stage's intermediate results are removed.
    """
    output_folder = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    fingerprint = Tables(spark, sf_dir).fingerprint(
        "documents", "labels", "benchmark", parameters=vocabulary_digest()
    )
    df = load_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        df = write_once(
            output_folder / f"{stage_number}-{name}",
            fingerprint,
            partial(stage, spark, df, sf_dir),
        )
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    options = parser.parse_args()
    run(build_session(), options.source, options.output)
