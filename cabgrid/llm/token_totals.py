"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

The cost of an update is proportional to the affected documents; the corpus is never rescanned.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, length, lit, zeroifnull

from cabgrid.llm.frames import text_bytes
from cabgrid.session import materialize, working_tables
from cabgrid.sinks.versioned import UpsertTable

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"


def insert_deltas(docs: DataFrame, tokenizer: str, token_count: Column) -> DataFrame:
    """Return deltas for inserted documents, given their `token_count` for a tokenizer version.

    Every row is counted, including duplicates. Null texts are treated as empty and null counts as
    0. A null `source` or `lang` is a valid grouping key. Other columns are ignored.
    """
    return docs.select(
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer).alias("tokenizer"),
        lit(1).cast("long").alias("n_docs"),
        length(text_bytes()).cast("long").alias("n_bytes"),
        zeroifnull(token_count).cast("long").alias("n_tokens"),
    )


def delete_deltas(inserted: DataFrame) -> DataFrame:
    """Return deltas that retract earlier `insert_deltas`."""
    return inserted.withColumns({name: -col(name) for name in MEASURES})


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace earlier `insert_deltas` with updated counts, texts or keys."""
    return delete_deltas(before).unionByName(after)


def _net_deltas(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


class TokenTotals:
    """Persisted token totals. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, SCHEMA, _net_deltas)

    @property
    def next_batch(self) -> int:
        return self._table.version + 1

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of deltas atomically. Can be used as a `foreachBatch` callback.

        Batch ids start at 0. An already committed batch is skipped without being read, so retries
        are idempotent. A batch that skips ahead is rejected, since the missing batches would later
        be mistaken for retries. An empty batch only advances the batch id.
        """
        if batch_id > self.next_batch:
            raise ValueError(f"batch {batch_id} came before batch {self.next_batch}")
        if batch_id == self.next_batch:
            with working_tables():
                self._table.upsert(materialize(_net_deltas(changes)), batch_id)

    def read(self) -> DataFrame:
        """Return one row per source, language and tokenizer, omitting keys that net to zero."""
        return self._table.read()

    def rollup(self) -> DataFrame:
        """Return totals and subtotals per tokenizer; `level` identifies each row's grouping set."""
        levels = array(*map(lit, ("source_lang", "source", "lang", "total")))
        level = levels[grouping("source") * 2 + grouping("lang")].alias("level")
        grouping_sets = [
            [*cols, "tokenizer"] for cols in (KEYS[:2], ["source"], ["lang"], [])
        ]
        sums = (F.sum(name).alias(name) for name in MEASURES)
        return self.read().groupingSets(grouping_sets, *KEYS).agg(level, *sums)
