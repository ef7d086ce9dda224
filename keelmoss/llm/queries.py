"""Predefined corpus queries: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

The directory holds ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Queries that train a model
exclude one fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelmoss.llm import (
    alignment,
    hard_negatives,
    language,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    sharding,
    substring_dedup,
    suffix_tree,
    toxicity,
)
from keelmoss.llm.frames import document_join_key, stored
from keelmoss.llm.spelling import TokenizerFile
from keelmoss.llm.words import tokenizer_file

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
DEDUPLICATED_LINES_SQL = (
    Path(__file__).with_name("deduplicated_lines.sql").read_text(encoding="utf-8")
)
DEDUPLICATED_PASSAGES_SQL = (
    Path(__file__).with_name("deduplicated_passages.sql").read_text(encoding="utf-8")
)
NEAR_DUPLICATES_SQL = (
    Path(__file__).with_name("near_duplicates.sql").read_text(encoding="utf-8")
)
TRAINING_TRIPLETS_SQL = (
    Path(__file__).with_name("training_triplets.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a suffix tree model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    tree = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard."""
    # The output does not include the text, so replace it with a digest to avoid shuffling it.
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.sha2("text", 256).alias("text"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(stored(digests), 8, size=F.col("size"))
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    row_id = F.monotonically_increasing_id().alias("row")
    key = F.col("key")
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stored(
        docs.select(
            row_id,
            document_join_key().alias("key"),
            "doc_id",
            "source",
            mixing.word_count().alias("size"),
        )
    )
    weighted = mixing.with_cycled_weights(
        mixing.compute_source_sizes(doc_sizes, F.col("size")), SOURCE_WEIGHT_CYCLE
    )
    rates = mixing.compute_sampling_rates(weighted)
    sampled_sizes = (
        mixing.mix_sources(doc_sizes, rates, key=key)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        mixing.with_source_rates(doc_sizes, rates, "own", key)
        .join(sampled_sizes, "row", "left")
        .select(
            "doc_id",
            "size",
            "own.source_size",
            "own.target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier ones, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.keep_bitmaps(docs), counts=True
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum instead of its ids."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), neighbours.build_index(vectors), 5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicate_groups(
        docs, near_dedup.SimilarityConfig(shingle_words=4)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its alignment links are."""
    tokenizer_a, tokenizer_b = (
        TokenizerFile.read(tokenizer_file(name, tokenizer_dir))
        for name in ALIGNED_TOKENIZERS
    )
    docs = read_table(spark, data_dir, "documents")
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = alignment.align_tokens(
        docs, tokenizer_a, tokenizer_b, (*count_cols, "groups", "packed_pairs")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with_support = alignment.with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all vectors, using those whose id is divisible by 100 as anchors."""
    return hard_negatives.mine_hard_negatives(
        vectors.filter("vec_id % 100 = 0"), vectors
    )


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`build_training_triplets` to the ``embeddings`` table."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed for repeating an earlier 20-word span, and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_spans(
        docs, substring_dedup.repeated_spans(docs), counts=True
    )
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    return deduplicated.select("doc_id", "n_removed", words.alias("words")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )
