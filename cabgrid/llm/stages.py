"""Pipeline stages that wrap the corpus operators. All except packing return documents.

All stages have the signature `(spark, docs, data_dir)`. They read only their input documents, and
handle nulls, duplicate rows and empty tables as the underlying operators do. Extra columns pass
through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cabgrid.llm.frames import word_count
from cabgrid.llm.language import identify_languages, train_language_model
from cabgrid.llm.mixing import cyclic_weights, expand_mix, plan_mix
from cabgrid.llm.near_duplicates import drop_near_duplicates
from cabgrid.llm.packing import pack_sequences, sequence_pieces
from cabgrid.llm.queries import BUDGET_SHARE, MAX_EPOCHS, SOURCE_WEIGHTS, VOCABULARY
from cabgrid.llm.repeats import remove_repeats
from cabgrid.llm.tokenizer import vocabulary_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def _use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Executors and their workers retain the buffers of their largest batch through all later stages.
    A stage's result is evaluated lazily, so the stage cannot restore the setting before returning.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator outputs cannot overwrite them."""
    names = enumerate(map(str.lower, docs.columns))
    return docs.toDF(
        *(name if name in DOCUMENT_COLUMNS else f"extra_{i}" for i, name in names)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`."""
    _use_small_batches(spark)
    aliased = _alias_extra_columns(docs)
    identified = identify_languages(aliased, train_language_model(aliased))
    return identified.filter("NOT rejected").select(aliased.columns).toDF(*docs.columns)


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars` and drop documents that become empty."""
    _use_small_batches(spark)
    aliased = _alias_extra_columns(docs)
    has_removals = size("removed") > 0
    text = when(has_removals, col("kept").cast("string")).otherwise(col("text"))
    deduplicated = remove_repeats(aliased, whole_characters=True).withColumn(
        "text", text
    )
    if "n_chars" in aliased.columns:
        n_chars = when(has_removals, length("text")).otherwise(col("n_chars"))
        deduplicated = deduplicated.withColumn("n_chars", n_chars)
    filtered = deduplicated.filter(~has_removals | (length("kept") > 0))
    return filtered.select(aliased.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in mix order, with one row for each time a document is sampled."""
    aliased = _alias_extra_columns(docs)
    weights = cyclic_weights(aliased, SOURCE_WEIGHTS)
    mix = expand_mix(plan_mix(aliased, weights, word_count(), BUDGET_SHARE, MAX_EPOCHS))
    return mix.orderBy("position").select(aliased.columns).toDF(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack 4,096-token training sequences and return each piece with its position and `ids`."""
    _use_small_batches(spark)
    return sequence_pieces(pack_sequences(docs, vocabulary_path(VOCABULARY)))
