"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.llm import stages
from cabgrid.llm.frames import stored_steps
from cabgrid.llm.queries import read_documents
from cabgrid.session import default_settings

STAGES = [
    ("language_id", stages.drop_unknown_languages),
    ("near_dedup", stages.keep_one_per_class),
    ("suffix_dedup", stages.cut_repeated_passages),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    requires recomputing at most part of one stage. Only the final checkpoint is kept, and the
    session configuration is restored on exit.
    """
    docs = read_documents(spark, sf_dir)
    small_batch_conf = {stages.BATCH_SETTING: str(stages.BATCH_BYTES)}
    with default_settings(spark, small_batch_conf), stored_steps(
        spark
    ) as checkpoint_result:
        for _, stage in STAGES[:-1]:
            with stored_steps(spark) as checkpoint:
                docs = checkpoint(stage(spark, docs, sf_dir))
        return checkpoint_result(STAGES[-1][1](spark, docs, sf_dir))
