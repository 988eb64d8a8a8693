"""Top-k BM25 search with integer scores, using pruning to avoid scoring most documents.

Documents are indexed into shards within their existing partitions. In each shard, the query terms' bitmaps group the
documents by the mask of terms they match. Masks are evaluated in descending order of their score upper bound, until
the next one cannot reach the current top k. Tasks emit only those top candidates, which Spark then merges.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortvalue.errors import InputError
from cohortvalue.llm.frames import (
    prefilter_by_keys,
    join_summary,
    distribute_to_executors,
    materialize_to_storage,
    utf8_bytes,
)
from cohortvalue.llm.kernels.arrays import bounded_slices
from cohortvalue.llm.kernels.presence_masks import (
    MaskSearch,
    Postings,
    Saturation,
    index_texts,
)
from cohortvalue.llm.tasks import read_distributed_batches
from cohortvalue.operators.ordering import get_top_rows
from cohortvalue.runtime import checkpoint

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHARD_BYTES = 8 * 2**20
MAX_SHARD_DOCUMENTS = 8192
QUERIES_PER_BLOCK = 1024

# Each shard is a multi-megabyte row. Spark buffers whole Parquet row groups, so write one row group per shard.
SHARD_FILE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one row per shard.

    To persist it, write ``shards`` as Parquet with ``SHARD_FILE_OPTIONS``. To reload it, pass that table to ``of``.
    """

    shards: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        text_col: str = "text",
        doc_id_col: str = "doc_id",
        shard_bytes: int = SHARD_BYTES,
    ) -> "LexicalIndex":
        """Index the full text of each document in a single pass, without a shuffle.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts and texts
        without terms are excluded from the document count and never match. Each row is a separate document, even if
        its id is duplicated or null. Other columns are ignored. A shard holds up to ``shard_bytes`` of text, or one
        oversized text, and a task needs about 15 times that in memory.
        """
        content_df = documents.select(
            col(doc_id_col).alias("id"), utf8_bytes(text_col).alias("content")
        )
        schema = StructType.fromDDL(
            f"doc_ids array<{content_df.dtypes[0][1]}>, lengths array<int>, terms array<binary>, counts array<int>, "
            "documents binary, frequencies binary"
        )
        index_partition = partial(
            _index_shards, layout=to_arrow_schema(schema), shard_bytes=shard_bytes
        )
        return cls.of(
            materialize_to_storage(
                content_df.mapInArrow(index_partition, schema), SHARD_FILE_OPTIONS
            )
        )

    @classmethod
    def of(cls, shards: DataFrame) -> "LexicalIndex":
        """Create an index from existing ``shards``, which may be a union of shards from several indexes."""
        lengths_df = shards.select(explode("lengths").alias("length"))
        n_documents, n_terms = lengths_df.agg(
            count_if(col("length") > 0), F.sum("length")
        ).first()
        return cls(shards, n_documents, n_terms or 0)

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        k1_tenths: int = 8,
        b_percent: int = 75,
        text_col: str = "text",
        query_id_col: str = "item_id",
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's top ``count`` documents scoring above 0, as query id, ``rank``, ``doc_id`` and ``score``.

        Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has an IDF weight of
        ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms has the length normalization factor
        ``m = 100 - b + b n N div L``. With term frequency ``tf``, each occurrence of the term in the query adds the
        weight times ``10**9 tf div (1000 tf + k1 m)`` to the document's score. The ranking is exact.

        Ties are broken by ascending document id, nulls last. Each row of ``queries`` is ranked independently, even if
        its id is duplicated or null. Null queries, queries without matches and an empty table on either side produce
        no rows. Query length and count are unbounded: queries stream through each shard ``block_queries`` at a time.
        """
        if count < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise InputError(
                "A search needs a count of 1 or more, a k1 that is not negative and a b from 0 to 100."
            )
        tokenized_df = checkpoint(
            queries.select(
                monotonically_increasing_id(), query_id_col, _extract_terms(text_col)
            ).toDF("query", "id", "terms")
        )
        search = partial(
            _search_shards,
            files=distribute_to_executors(self._weighted(tokenized_df), block_queries),
            saturation=Saturation(self.n_documents, self.n_terms, k1_tenths, b_percent),
            count=count,
            block_queries=block_queries,
        )
        id_type = self.shards.schema["doc_ids"].dataType.elementType.simpleString()
        candidates_df = self.shards.mapInArrow(
            search, f"query long, doc_id {id_type}, score long"
        )
        top_k_df = get_top_rows(
            candidates_df,
            [desc("score"), asc_nulls_last("doc_id")],
            count,
            by=["query"],
        )
        results_df = top_k_df.join(tokenized_df.drop("terms"), "query")
        return results_df.select(
            col("id").alias(query_id_col),
            col("position").alias("rank"),
            "doc_id",
            "score",
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's indexed ``terms`` with positive IDF, and their ``weights`` (IDF times count in query)."""
        query_terms = checkpoint(
            queries.select("query", explode("terms").alias("term"))
            .groupBy("query", "term")
            .count()
        )
        shard_terms = self.shards.select(inline(arrays_zip("terms", "counts"))).toDF(
            "term", "df"
        )
        doc_freqs = (
            prefilter_by_keys(shard_terms, query_terms.select("term"))
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf = floor(1000 * ln((2.0 * self.n_documents + 2) / (2.0 * col("df") + 1)))
        query_counts = query_terms.groupBy("term").agg(F.count("*").alias("n_rows"))
        term_idfs = checkpoint(
            doc_freqs.select("term", idf.alias("rarity"))
            .where("rarity > 0")
            .join(query_counts, "term")
        )
        entry = struct(
            col("term").alias("terms"), (col("rarity") * col("count")).alias("weights")
        )
        weighted_df = (
            join_summary(query_terms, term_idfs, "term")
            .groupBy("query")
            .agg(collect_list(entry).alias("entries"))
        )
        return weighted_df.select("query", "entries.terms", "entries.weights")


def _extract_terms(text_col: str) -> Column:
    lowercased = translate(text_col, UPPER_CASE, UPPER_CASE.lower())
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0).cast("array<binary>")


def _index_shards(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split rows into shards and build an inverted index for each. Sorting by id lets document position break ties."""
    min_bytes = -(-shard_bytes // MAX_SHARD_DOCUMENTS)
    for batch in batches:
        for shard_slice in bounded_slices(
            np.maximum(pc.binary_length(batch["content"]).to_numpy(), min_bytes),
            shard_bytes,
        ):
            rows = batch[shard_slice].sort_by("id")
            shard = index_texts(rows["content"].to_pylist())
            arrays = (
                rows["id"],
                pa.array(shard.lengths),
                shard.terms,
                pa.array(shard.counts),
            )
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            columns += [
                pa.array([values.tobytes()])
                for values in (shard.documents, shard.frequencies)
            ]
            yield pa.record_batch(columns, names=layout.names).cast(layout)


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    files: Sequence[str],
    saturation: Saturation,
    count: int,
    block_queries: int,
) -> Iterator[pa.RecordBatch]:
    """Stream the queries through each shard, using top scores from the task's earlier shards as pruning thresholds."""
    top_scores_by_block: dict[int, np.ndarray] = {}
    for doc_ids, shard in _read_shards(batches):
        for block_index, block in enumerate(
            read_distributed_batches(files, block_queries)
        ):
            search = MaskSearch(
                shard, block["terms"].flatten().cast(shard.terms.type), saturation
            )
            top_scores = top_scores_by_block.setdefault(
                block_index, np.zeros((len(block), count), np.int64)
            )
            query_ids, doc_indices, scores = map(
                np.concatenate, zip(*_search_block(search, block, top_scores))
            )
            yield pa.record_batch(
                {
                    "query": query_ids,
                    "doc_id": doc_ids.take(doc_indices),
                    "score": scores,
                }
            )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Postings]]:
    for batch in batches:
        for row in batch.to_struct_array():
            lengths, counts = (
                row[name].values.to_numpy() for name in ("lengths", "counts")
            )
            doc_indices = np.frombuffer(row["documents"].as_buffer(), np.uint16)
            frequencies = np.frombuffer(row["frequencies"].as_buffer(), np.int32)
            yield row["doc_ids"].values, Postings(
                lengths, row["terms"].values, counts, doc_indices, frequencies
            )


def _search_block(
    search: MaskSearch, block: pa.RecordBatch, top_scores: np.ndarray
) -> Iterator[tuple]:
    weights = block["weights"].flatten().to_numpy()
    offsets = block["terms"].offsets.to_numpy()
    for query_id, bounds, query_top_scores in zip(
        block["query"].to_numpy(), pairwise(offsets - offsets[0]), top_scores
    ):
        matched_terms = bounds[0] + np.flatnonzero(search.rows[slice(*bounds)] >= 0)
        if len(matched_terms):
            doc_indices, scores = search.best(
                search.rows[matched_terms], weights[matched_terms], query_top_scores
            )
            query_top_scores[:] = np.sort(np.append(query_top_scores, scores))[
                -len(query_top_scores) :
            ]
        else:
            doc_indices = scores = matched_terms
        yield np.full(len(scores), query_id), doc_indices, scores
