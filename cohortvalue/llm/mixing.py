"""Mixes sources to target weights in fixed-length token blocks, with built-in functions only.

1. Each source's documents are laid end to end in a hashed order, and that stream is cut into blocks.
2. The slots of every output shard draw their sources at random. The draws are made without replacement from an urn with
   one ticket per block that a source is to give. A shard's source counts are thus multinomial, conditioned on the
   totals, so that even a small source meets its target.
3. A source's ``k``-th slot takes the block that a keyed permutation of its block indices puts in place ``k``. Each
   epoch has its own permutation, and no block comes again before all have come once.
4. Slots are joined to blocks on source and index.

No permutation is ever stored or sorted, and every draw is a hash, so retried tasks and reruns agree.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.numeric import hash_bucket, null_to_zero
from cohortvalue.llm.frames import (
    WORD_PATTERN,
    nest_rows,
    evaluate_once,
    materialize_to_storage,
    unnest_rows,
)
from cohortvalue.operators.joins import Lookup, null_safe_join
from cohortvalue.operators.ordering import repeat_rows, with_running_totals
from cohortvalue.runtime import checkpoint, get_partition_count

SHUFFLE_ROUNDS = 48
PACKING_BUCKETS = 2**12
SHARDS_PER_BUCKET = 32
WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixSettings:
    """The mix holds ``budget`` times the tokens of its input, and no source more than ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 1024
    blocks_per_shard: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.blocks_per_shard) < 1
        ):
            raise InputError(
                "A mix needs a budget that is not negative, and positive epochs, blocks and shards."
            )


@dataclass(frozen=True)
class Mixture:
    """A mix, held as the ``pieces`` of numbered ``rows`` that fill its ``slots``; ``sources`` has the targets."""

    rows: DataFrame
    sources: Lookup
    slots: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Every input row with its ``size``, its ``source_size`` and ``target``, and the tokens ``taken`` from it."""
        taken = self.pieces.groupBy("number").agg(F.sum("n_tokens").alias("taken"))
        rows = self.rows.join(taken, "number", "left").withColumn(
            "taken", null_to_zero("taken")
        )
        described = self.sources.attach(rows, ["source"], match_nulls=True)
        return unnest_rows(described, "size", "source_size", "target", "taken")

    def blocks(self, tokenize: Callable[[Column], Column]) -> DataFrame:
        """The ``tokens`` and the ``source`` in each ``shard`` and ``slot``.

        ``tokenize`` gives the array of tokens of an input row, which it gets as a struct. A block is short only at the
        end of a source's epoch or of its target.
        """
        rows = self._rows_with_pieces().select(
            "source", "pieces", evaluate_once(tokenize(col("row"))).alias("tokens")
        )
        filled = transform(
            "pieces",
            lambda piece: piece.withField("part", _slice_tokens("tokens", piece)),
        )
        in_order = sort_array(collect_list(struct("offset", "part")))
        parts = rows.select("source", inline(filled))
        return parts.groupBy("shard", "slot", "source").agg(
            flatten(in_order["part"]).alias("tokens")
        )

    def excerpts(self, text: str = "text") -> DataFrame:
        """A mix of words as documents again: each input ``row``, as a struct, once per ``epoch`` that takes any of it.

        ``text`` is the row's own if the epoch takes all of it, and otherwise the words that lie in drawn blocks.
        """
        own = col("row")[text]
        is_partial = col("taken") < col("size")
        words = evaluate_once(
            when(is_partial, regexp_extract_all(own, lit(WORD_WITH_SPACE_PATTERN), 0))
        )
        rows = self._rows_with_pieces("epoch").withColumn("words", words)
        drawn = array_join(
            flatten(transform("pieces", lambda piece: _slice_tokens("words", piece))),
            "",
        )
        return rows.select(
            "row", "epoch", when(is_partial, drawn).otherwise(own).alias("text")
        )

    def _rows_with_pieces(self, *by: str) -> DataFrame:
        piece = struct("first_token", "n_tokens", "shard", "slot", "offset")
        gathered = self.pieces.groupBy("number", *by).agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("taken"),
        )
        return self.rows.join(gathered, "number")


def mix_sources(
    documents: DataFrame,
    size: Column,
    weight: Callable[[Column], Column],
    settings: MixSettings = MixSettings(),
    source: str = "source",
    doc_id: str = "doc_id",
) -> Mixture:
    """Share a token budget among sources by weight and fill it with blocks of their documents.

    ``size`` is a row's number of tokens. ``weight`` turns a column of the distinct sources into their weights. A target
    stops at ``max_epochs`` times its source, and the excess goes to the others by weight. Every source gives its target
    to the nearest token, and no token is taken more than ``max_epochs`` times.

    Null is a source like any other. A null or negative size or weight counts as 0, and gives nothing. A long document
    spans many blocks. Repeated rows are separate documents. Ids order the documents and may be null or tie, in which
    case the smaller size comes first. An empty table gives an empty mix.

    One task sees the totals of all sources. The documents of a source, however large, are packed in thousands of
    buckets.
    """
    size = greatest(size.cast("long"), lit(0))
    rows = materialize_to_storage(
        nest_rows(
            documents,
            number=monotonically_increasing_id(),
            id=col(doc_id),
            source=col(source),
            size=size,
        )
    )
    sources = Lookup.of(_compute_source_targets(rows, weight, settings))
    slots = _assign_blocks(_sample_sources(sources.table, settings), sources, settings)
    matches = null_safe_join(
        _pack_documents(rows, settings), slots, ["source", "block"]
    )

    block_start = col("block") * settings.block_tokens - col("offset")
    first = greatest(block_start, lit(0))
    stop = least(block_start + col("length"), col("size"))
    pieces = matches.select(
        "number",
        "epoch",
        "shard",
        "slot",
        "offset",
        first.alias("first_token"),
        (stop - first).alias("n_tokens"),
    )
    return Mixture(rows, sources, slots, pieces.filter("n_tokens > 0"))


def cycling_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Give the sources, in the order of their code points and with null last, these weights over and over."""

    def weight(source: Column) -> Column:
        rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit(list(weights)), rank % len(weights))

    return weight


def permute_index(index: Column, size: Column, *keys: Column | str) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. size - 1`` that ``keys`` select.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), a bijection for every size: each step pairs all
    indices off, and a hash of the pair decides whether the two change places.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        partner = pmod(hash_bucket(size, step, *keys) - place, size)
        return when(
            xxhash64(greatest(place, partner), step, *keys) < 0, partner
        ).otherwise(place)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _slice_tokens(tokens: str, piece: Column) -> Column:
    return F.slice(tokens, piece["first_token"] + 1, piece["n_tokens"])


def _compute_source_targets(
    rows: DataFrame, weight: Callable[[Column], Column], settings: MixSettings
) -> DataFrame:
    """One row per source, with its target and the tickets that it puts into the urn."""
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", greatest(weight(col("source")).cast("double"), lit(0.0))
    )

    # As the tokens per unit of weight rise, sources reach their caps in this order. Capping those before any one of
    # them gives a lower bound on that level, and the bound is met at the first source that stays below its cap.
    cap = col("source_size") * float(settings.max_epochs)
    in_order = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = in_order.rowsBetween(0, Window.unboundedFollowing)
    everyone = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_over = F.sum("source_size").over(everyone) * settings.budget - null_to_zero(
        F.sum(cap).over(earlier)
    )
    levels = sources.withColumn(
        "level", try_divide(left_over, F.sum("weight").over(onwards))
    )
    targets = levels.withColumn(
        "target",
        least(cap, null_to_zero(col("weight") * F.max("level").over(everyone))),
    )

    def blocks(tokens: Column) -> Column:
        return _div(tokens + settings.block_tokens - 1, settings.block_tokens)

    quota = F.round("target").cast("long")
    per_epoch = greatest("source_size", lit(1))
    n_draws = _div(quota, per_epoch) * blocks(per_epoch) + blocks(quota % per_epoch)
    return targets.withColumns(
        {"quota": quota, "n_blocks": blocks(per_epoch), "n_draws": n_draws}
    ).withColumns(
        {
            "first_ticket": null_to_zero(F.sum("n_draws").over(earlier)),
            "n_tickets": F.sum("n_draws").over(everyone),
        }
    )


def _sample_sources(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Per shard and source, the ``count`` of the slots that drew the source, and which ``slots`` those are."""
    tickets = repeat_rows(
        sources.select("source", "n_draws", "first_ticket", "n_tickets"),
        "n_draws",
        "ticket",
    )
    place = permute_index(
        col("first_ticket") + col("ticket"), col("n_tickets"), lit(settings.seed)
    )
    drawn = tickets.select("source", place.alias("place"))
    return drawn.groupBy(
        _div("place", settings.blocks_per_shard).alias("shard"), "source"
    ).agg(
        count("*").alias("count"),
        sort_array(collect_list(col("place") % settings.blocks_per_shard)).alias(
            "slots"
        ),
    )


def _assign_blocks(
    counts: DataFrame, sources: Lookup, settings: MixSettings
) -> DataFrame:
    """One row per slot, with the index of its ``block`` and the ``length`` that it takes of it."""
    numbered = with_running_totals(
        checkpoint(counts),
        ["source"],
        _div("shard", SHARDS_PER_BUCKET),
        ["shard"],
        ["count"],
    )
    spread = numbered.repartition(
        get_partition_count(counts.sparkSession), "shard", "source"
    )
    slots = spread.select(
        "shard", "source", "count_before", posexplode("slots").alias("turn", "slot")
    )
    draw = col("count_before") + col("turn")
    size = col("source_size")
    slots = sources.attach(slots, ["source"], match_nulls=True).withColumns(
        {"epoch": _div(draw, col("n_blocks")), "index": draw % col("n_blocks")}
    )
    # A source's short last block stays last, so that all draws before it are of full length.
    index = col("index")
    n_full = _div(size, settings.block_tokens)
    block = when(
        index < n_full,
        permute_index(index, n_full, lit(settings.seed), "epoch", "source"),
    ).otherwise(index)
    remaining = (
        least(size, col("quota") - col("epoch") * size) - index * settings.block_tokens
    )
    length = least(remaining, lit(settings.block_tokens))
    return slots.select(
        "shard", "slot", "source", "epoch", block.alias("block"), length.alias("length")
    )


def _pack_documents(rows: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per document and block that it reaches into; ``offset`` is where it begins in its source's stream."""
    sized = rows.filter("size > 0").select("number", "id", "source", "size")
    bucket = hash_bucket(PACKING_BUCKETS, lit(settings.seed), "id")
    packed = with_running_totals(
        sized, ["source"], bucket, ["id", "size", "number"], ["size"]
    )
    offset = col("size_before")
    blocks = sequence(
        _div(offset, settings.block_tokens),
        _div(offset + col("size") - 1, settings.block_tokens),
    )
    return packed.select(
        "number",
        "source",
        "size",
        offset.alias("offset"),
        explode(blocks).alias("block"),
    )
