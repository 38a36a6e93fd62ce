"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language whose model has the lowest cross-entropy, in bits per character.
The prediction is rejected if that value exceeds a threshold calibrated on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    pmod,
    when,
    xxhash64,
)

from cabgrid.llm.arrays import lengths_to_offsets
from cabgrid.llm.frames import (
    nondeterministic_arrow_udf,
    shared,
    stored_steps,
    text_bytes,
    with_struct_fields,
)
from cabgrid.llm.kneser_ney import GramReader, KneserNey, sum_gram_counts
from cabgrid.session import materialize

UNDETERMINED = "und"
MAX_MODEL_GRAMS = 2_000_000
CALIBRATION_ONE_IN = 10
# Tolerance for one out-of-vocabulary word, so that short texts are not rejected by chance.
ALLOWANCE_BITS = 64

PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "entropy": pa.float64(),
        "rival_entropy": pa.float64(),
    }
)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models and cross-entropy thresholds, sorted alphabetically by language."""

    order: int
    languages: list[str]
    models: list[KneserNey]
    limits: np.ndarray

    def _bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total surprisal under each model, and its character count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for gram_slice in GramReader(self.order).read(_decode_texts(texts)):
            non_empty = gram_slice.lengths > 0
            rows = gram_slice.texts[non_empty]
            starts = lengths_to_offsets(gram_slice.lengths)[:-1][non_empty]
            np.add.at(lengths, rows, gram_slice.lengths[non_empty])
            for model_bits, model in zip(bits.T, self.models):
                surprisals = model.bits(gram_slice.distinct).take(gram_slice.numbers)
                np.add.at(model_bits, rows, np.add.reduceat(surprisals, starts))
        return bits, np.maximum(lengths, 1)

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, returning `PREDICTION_TYPE` structs."""
        no_letter = np.array(
            [not any(map(str.isalpha, text)) for text in _decode_texts(texts)], bool
        )
        undetermined = no_letter | (not self.models)
        bits, lengths = self._bits(texts)
        # Pad with two infinite-entropy sentinels so that a best and a runner-up always exist.
        entropies = np.column_stack(
            [bits / lengths[:, None], np.full((len(texts), 2), np.inf)]
        )
        best_idx = np.where(undetermined, len(self.models), entropies.argmin(axis=1))
        best_entropy, runner_up = np.sort(entropies, axis=1)[:, :2].T
        best_entropy = np.where(undetermined, 0, best_entropy)
        thresholds = np.append(self.limits, np.inf)[best_idx] + ALLOWANCE_BITS / lengths
        # Softmax confidence over all languages, plus an unknown class scored at the threshold.
        margins = np.column_stack([entropies, thresholds]) - best_entropy[:, None]
        normalizer = np.exp2(np.minimum(-margins * np.sqrt(lengths)[:, None], 100)).sum(
            axis=1
        )
        columns = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": pa.array(np.where(undetermined, 0, 1 / np.maximum(normalizer, 1))),
            "rejected": pa.array(no_letter | (best_entropy > thresholds)),
            "entropy": pa.array(best_entropy, mask=undetermined),
            "rival_entropy": pa.array(
                runner_up, mask=undetermined | np.isinf(runner_up)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = shared(spark, model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.guess(texts)

    return nondeterministic_arrow_udf(predict, PREDICTION_TYPE)(text_bytes())


def _gram_counts(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count each `gram` per `lang`, both overall and excluding held-out (`reserved`) texts."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = GramReader(order)
        for batch in batches:
            labels = batch.select(["lang", "reserved"])
            for rows in (
                labels.to_pandas().groupby(["lang", "reserved"]).indices.values()
            ):
                gram_slices = reader.read(_decode_texts(batch["content"].take(rows)))
                if partial_counts := [
                    (s.distinct, np.bincount(s.numbers)) for s in gram_slices
                ]:
                    grams, counts = sum_gram_counts(
                        *map(np.concatenate, zip(*partial_counts))
                    )
                    output = labels.take(np.full(len(grams), rows[0]))
                    output = output.append_column(
                        "gram", pa.array(grams.view(f"U{order}")[:, 0])
                    )
                    yield output.append_column("count", pa.array(counts))

    return (
        labelled_df.select("lang", "reserved", text_bytes().alias("content"))
        .mapInArrow(
            count_grams, "lang string, reserved boolean, gram string, count long"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(when(col("reserved"), 0).otherwise(col("count"))).alias("unreserved"),
        )
    )


def _most_frequent(counts_df: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most `max_grams` of the most frequent n-grams, with an equal quota per language."""
    quota = max_grams // max(counts_df.select("lang").distinct().count(), 1)
    bucket = floor(log2("count")) * 16 + pmod(xxhash64("gram"), lit(16))
    bucketed_df = counts_df.withColumn("grade", bucket)
    running_count = F.sum(count("*")).over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    )
    buckets_df = bucketed_df.groupBy("lang", "grade").agg(running_count.alias("so_far"))
    return bucketed_df.join(
        buckets_df.where(col("so_far") <= quota), ["lang", "grade"], "semi"
    )


def _fit_model(
    counts: pa.Table, count_col: str, order: int, thresholds: dict[str, float]
) -> LanguageModel:
    """Fit one model per language. A missing threshold defaults to the highest one, or infinity."""
    counts = counts.filter(pc.field(count_col) > 0)
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        grams = (
            np.array(lang_counts["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models.append(KneserNey(grams, lang_counts[count_col].to_numpy()))
    default_threshold = max(thresholds.values(), default=np.inf)
    lang_thresholds = np.array(
        [thresholds.get(language, default_threshold) for language in languages]
    )
    return LanguageModel(order, languages, models, lang_thresholds)


def _calibrate(
    model: LanguageModel, holdout_df: DataFrame, false_rejection_rate: float
) -> dict:
    """Compute per-language thresholds midway between the median best and runner-up entropies.

    The runner-up model approximates the cross-entropy of text in an unknown language. A threshold
    is raised if it would reject more than `false_rejection_rate` of the language's own texts.
    """

    def quantile(column: str, q: float) -> Column:
        # Rounding bounds the number of distinct values that the aggregation holds in memory.
        return percentile(F.round(column, 2), q)

    midpoint = (quantile("entropy", 0.5) + quantile("rival_entropy", 0.5)) / 2
    predictions_df = holdout_df.select(
        "lang", _predict_language(holdout_df.sparkSession, model).alias("guess")
    )
    correct_df = predictions_df.select("lang", "guess.*").where(
        "lang = lang_pred AND entropy >= 0"
    )
    threshold = greatest(midpoint, quantile("entropy", 1 - false_rejection_rate))
    return dict(correct_df.groupBy("lang").agg(threshold).collect())


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_grams: int = MAX_MODEL_GRAMS,
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, without deduplicating.

    N-grams are counted over all these rows. The model keeps at most `max_grams` of them, which
    bounds the data collected and broadcast. One text in ten is held out to calibrate thresholds,
    then included in the final fit. With no labelled text, the model contains no languages.
    """
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_ONE_IN)) == 0
    labelled_df = (
        docs.select("lang", "text").dropna().withColumn("reserved", is_holdout)
    )
    with stored_steps(docs.sparkSession):
        frequent_df = _most_frequent(
            materialize(_gram_counts(labelled_df, order)), max_grams
        )
        counts = frequent_df.drop("grade").toArrow()
    calibration_model = _fit_model(counts, "unreserved", order, {})
    thresholds = _calibrate(
        calibration_model, labelled_df.where("reserved"), false_rejection_rate
    )
    return _fit_model(counts, "count", order, thresholds)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `PREDICTION_TYPE` columns, computed solely from each row's full `text`.

    `lang_pred` is the most likely language (the first on ties), even if the text is `rejected`.
    `score` ranges from 0 to 1 and is below 0.5 for rejected texts. Texts that are null or have no
    letters are labelled `und`, scored 0 and rejected. A model with no languages labels every text
    `und` but rejects only those that are null or have no letters. Existing columns with the same
    names are replaced. Empty input yields empty output.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))
