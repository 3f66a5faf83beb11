"""Count tokens, caching the results to avoid re-encoding a text with the same tokenizer.

The cache is a Parquet table of counts keyed by the SHA-256 of the normalised text and partitioned by tokenizer
digest. It is read once per run, and lookups use only digests. Cache misses are deduplicated, encoded and appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from bankstrata.functions.sql import named_columns
from bankstrata.llm.corpus import (
    limit_arrow_batches,
    read_table,
    checkpoint_and_release_shuffle,
)
from bankstrata.llm.vocabulary import Vocabulary
from bankstrata.model.columns import to_ddl
from bankstrata.operators.frames import create_empty_df, union_all
from bankstrata.operators.joins import is_small, join_dimension
from bankstrata.session import new_scratch_path
from bankstrata.storage.files import FileSystem

CONTEXT_TOKENS = 4096

_CACHE_COLUMNS = {"digest": "string", "n_tokens": "bigint"}


class TokenCountCache:
    """Cached token counts for one tokenizer, stored under a directory that multiple tokenizers can share."""

    def __init__(self, spark: SparkSession, cache_dir: str, vocabulary: Vocabulary):
        self._spark = spark
        self.vocabulary = vocabulary
        self.path = f"{cache_dir}/tokenizer={vocabulary.digest}"

    def read(self) -> DataFrame:
        """Read the cached `digest` and `n_tokens` rows. Concurrent runs may have written duplicates."""
        if not FileSystem(self._spark, self.path).exists(self.path):
            return create_empty_df(self._spark, _CACHE_COLUMNS)
        return self._spark.read.schema(to_ddl(_CACHE_COLUMNS)).parquet(self.path)

    def find(self, digests_df: DataFrame) -> DataFrame:
        """Look up `n_tokens` per distinct `digest` (null on a miss). Small lookups avoid shuffling the whole cache."""
        cached_df = self.read()
        if is_small(digests_df):
            cached_df = cached_df.join(broadcast(digests_df), "digest", "left_semi")
        return digests_df.distinct().join(
            cached_df.groupBy("digest").agg(*named_columns(n_tokens="min(n_tokens)")),
            "digest",
            "left",
        )

    def append(self, texts_df: DataFrame) -> DataFrame:
        """Encode (`digest`, `content`) rows and return their token counts, caching them only if all rows succeed."""
        limit_arrow_batches(self._spark)
        vocabulary = self.vocabulary

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_counter = vocabulary.counter()
            for batch in batches:
                counts = pa.array(
                    map(token_counter, batch["content"].to_pylist()), pa.int64()
                )
                yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

        counts_df = checkpoint_and_release_shuffle(
            texts_df.mapInArrow(count_batch_tokens, to_ddl(_CACHE_COLUMNS))
        ).read()
        counts_df.write.parquet(self.path, mode="append")
        return counts_df


def count_tokens(
    docs: DataFrame, cache: TokenCountCache, content: str = "text"
) -> DataFrame:
    """Return `doc_id` and the `n_bytes` and `n_tokens` of the normalised content for each row of `docs`.

    `content` is a SQL expression for the text to encode, such as `trim(text)`. Null is treated as empty text with zero
    tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated. Duplicate rows and rows with null ids
    are counted like any other. Other columns are ignored. Empty input produces empty output.
    """
    texts_df = docs.selectExpr(
        "doc_id", f"make_valid_utf8(coalesce({content}, '')) AS content"
    ).selectExpr("*", "sha2(content, 256) AS digest")
    digests_df = checkpoint_and_release_shuffle(
        texts_df.selectExpr(
            "doc_id", "digest", "CAST(octet_length(content) AS bigint) AS n_bytes"
        )
    ).read()
    lookup_checkpoint = checkpoint_and_release_shuffle(
        cache.find(digests_df.select("digest")), misses="count_if(n_tokens IS NULL)"
    )
    count_dfs = [lookup_checkpoint.read().filter("n_tokens IS NOT NULL")]
    if lookup_checkpoint.metrics["misses"]:
        misses_df = lookup_checkpoint.read().filter("n_tokens IS NULL").select("digest")
        count_dfs.append(
            cache.append(_deduplicate_by_digest(texts_df.drop("doc_id"), misses_df))
        )
    return join_dimension(
        digests_df, union_all(count_dfs), "digest", "inner", profile=digests_df
    ).select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context limit. Defaults to an empty cache."""
    cache = TokenCountCache(
        spark, cache_dir or new_scratch_path(spark, "token-counts"), Vocabulary.load()
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), cache)
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def _deduplicate_by_digest(texts_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Return one text per digest in `digests_df`. Rows are deduplicated map-side and shuffled at most once."""
    if is_small(digests_df):
        return texts_df.join(
            broadcast(digests_df), "digest", "left_semi"
        ).dropDuplicates(["digest"])
    return texts_df.dropDuplicates(["digest"]).join(digests_df, "digest")
