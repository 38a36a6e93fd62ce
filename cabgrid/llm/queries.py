"""Jobs that run the corpus operators on a data directory with production parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and `embeddings` (vec_id,
embedding). Each job returns its operator's results, with checksums in place of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from cabgrid.llm.frames import digest, text_bytes, word_count
from cabgrid.llm.inner_products import top_inner_products
from cabgrid.llm.language import identify_languages, train_language_model
from cabgrid.llm.licenses import scan_licenses
from cabgrid.llm.mixing import cyclic_weights, plan_mix
from cabgrid.llm.near_duplicates import near_duplicate_classes
from cabgrid.llm.neighbours import build_index, nearest_neighbours
from cabgrid.llm.packing import pack_sequences, sequence_pieces
from cabgrid.llm.repeats import remove_repeats
from cabgrid.llm.sharding import assign_shards
from cabgrid.llm.token_totals import TokenTotals, insert_deltas
from cabgrid.llm.tokenizer import token_count, vocabulary_path
from cabgrid.session import new_scratch_path, tidy
from cabgrid.sources.tables import table_path

ROW_OVERHEAD_BYTES = 16
VOCABULARY = "word_bpe_49k"
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        digest(col("text")).alias("digest"),
    )
    return assign_shards(docs, group=col("digest")).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "entropy"
    )


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    mix_plan = plan_mix(doc_sizes, weights, col("size"), BUDGET_SHARE, MAX_EPOCHS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, batch: int = 0
) -> DataFrame:
    """Aggregate document, byte and token counts by source and language, with subtotals.

    Documents in `data_dir` are added to the totals stored in `output`, with `batch` as the batch id.
    """
    tokens = token_count(spark, vocabulary_path(VOCABULARY))
    totals = TokenTotals(
        spark, f"{output or new_scratch_path(spark, 'tokens')}/token_totals"
    )
    totals.commit(
        insert_deltas(read_documents(spark, data_dir), VOCABULARY, tokens), batch
    )
    return totals.rollup()


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product matches for every 50th embedding, excluding itself."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def _format_labels(detections: Column) -> Column:
    return array_join(sort_array(array_distinct(detections["label"])), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences and where any of the four base phrases occur."""
    base_matches = F.filter("detections", lambda d: d["kind"] == "base")
    reported_matches = F.filter(
        "detections", lambda d: (d["kind"] == "base") | ~d["suppressed"]
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(reported_matches).alias("labels"),
        zeroifnull(array_max(reported_matches["confidence"])).alias("score"),
    )


@tidy
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th embedding, excluding itself."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's location."""
    docs = read_documents(spark, data_dir)
    return sequence_pieces(pack_sequences(docs, vocabulary_path(VOCABULARY))).drop(
        "ids"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, each identified by its minimum `doc_id`."""
    classes = near_duplicate_classes(read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and return per-document statistics."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
