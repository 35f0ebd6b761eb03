"""From raw documents to token files: identify languages, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory. All but the last
preserve the schema of `docs`, including extra columns, and return an empty DataFrame for empty input.
No stage truncates or special-cases very long texts.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source folder> <output folder>
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.llm import language, production
from parcelspec.llm.decontamination import decontaminate
from parcelspec.llm.jobs import round_trip_tokens, table
from parcelspec.llm.mixing import mix, assign_training_order
from parcelspec.llm.simhash import drop_near_duplicates
from parcelspec.llm.token_files import estimate_file_count
from parcelspec.llm.tokenizing import Encoder
from parcelspec.session import start_session
from parcelspec.storage.scratch import stage

log = logging.getLogger(__name__)


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Keep documents that meet the language score threshold. Without `model`, train on the labelled documents.

    Drops null texts, texts without letters and texts mostly in a script that no known language uses. A null `lang`
    is filled with the prediction. Duplicate rows and null ids are kept. If the model has no languages, there is
    nothing to score against, so logs a warning and returns all texts with letters unchanged.
    """
    model = model or language.train(docs)
    if not model.languages:
        log.warning(
            "no document declares a language and no model was given; keeping all texts with letters"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = language.predict_language("text", model)
    scored_df = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    confident_df = scored_df.filter(
        F.col("found.score") >= production.MIN_LANGUAGE_SCORE
    )
    row_with_lang = F.col("row").withField(
        "lang", F.coalesce("row.lang", "found.lang_pred")
    )
    return confident_df.select(row_with_lang.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Exact duplicates collapse to one row, null ids sort last, and null and empty texts form one group.
    """
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. All other rows are kept, even if malformed."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production mixture; a document sampled in two epochs is returned twice.

    A null language or source gets its own mixture node, a null text has no tokens, and rows with the same
    id are sampled together.
    """
    return mix(docs, production.build_mixture_config(), Encoder().count("text"))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token ids in a seeded order that spaces out duplicates, and return their file locations.

    A null or empty text encodes to just the end token, and rows with null ids are written as usual. Without
    `output` the files are temporary and last only as long as the application.
    """
    # Estimate the file count from the unordered documents to avoid an extra shuffle.
    return round_trip_tokens(
        assign_training_order(docs, production.build_mixture_config().seed),
        output,
        "position",
        estimate_file_count(docs),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    stage_kwargs = {
        identify_languages: {"model": model},
        write_token_files: {"output": output},
    }
    for name, stage_fn in STAGES:
        docs = stage(
            stage_fn(spark, docs, sf_dir, **stage_kwargs.get(stage_fn, {})), name
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="new folder for the token files, their manifest and the document index",
    )
    parser.add_argument(
        "--labelled",
        help="Parquet table of text and lang to learn from, instead of the documents",
    )
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    model = language.train(spark.read.parquet(args.labelled)) if args.labelled else None
    index_df = run_pipeline(spark, args.source, args.output, model)
    index_df.write.parquet(f"{args.output}/documents")


if __name__ == "__main__":
    main()
