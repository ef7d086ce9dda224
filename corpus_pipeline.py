"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. All stages but the last preserve their input columns, including any extra ones, so a stage's
output can be persisted and passed to the next. Every stage returns an empty DataFrame for empty input.

When run as a script, it writes one row per training sequence::

    spark-submit corpus_pipeline.py <sf_dir> <new folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelmoss.llm import line_dedup, mixing, near_dedup, packing, toxicity
from keelmoss.llm.frames import stores_result
from keelmoss.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from keelmoss.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags.

    Each full text is classified independently, so duplicate rows get the same result. Null and empty texts have no
    toxic features. If the labels carry no signal, for example when all of them are toxic, every row is kept.
    """
    model = toxicity.fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``.

    A document that loses all its lines of ten or more characters is dropped as a duplicate. Documents that were
    already null or empty are kept, and lines are compared in full regardless of length. Rows with the same id,
    including duplicates, count as one document and are not deduplicated against each other.
    """
    deduplicated = line_dedup.deduplicate_lines(docs, keep_stubs=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster whose full texts share 80% of their five-word shingles.

    The document with the smallest id is kept, with null ids sorted last. Null and empty texts are not clustered and
    are kept. Rows with the same id and text are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match weights that cycle through 1, 2, 3 across the sources, with the null source last.

    The output has about as many words as the input. A document appears at most three times and keeps its id. Null,
    empty and very long texts use their source's sampling rate, and duplicate rows are sampled identically.
    """
    weighted_sources = mixing.with_cycled_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHT_CYCLE
    )
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(weighted_sources))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ids and its position in a sequence.

    A null or empty text yields one piece containing only the end token, and long texts are split as needed.
    Each duplicate row yields its own pieces, and pieces of equal length are assigned to slots in hash order.
    """
    packed = packing.pack_pieces(packing.tokenize_into_pieces(docs))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stores_result(lambda df, stage=stage: stage(spark, df, sf_dir))(docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the stages and write the assembled sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("inputs", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    packing.assemble_sequences(run(spark, args.inputs)).write.parquet(args.output)


if __name__ == "__main__":
    main()
