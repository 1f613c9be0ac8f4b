"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of blocks with equal word counts. A source's candidate block ``k`` has the
priority quotient ``target / (2k + 1)``, and the candidates with the highest quotients are selected.
Blocks are assigned to shards in that order, so every shard has a whole number of blocks from each
source, and each individual shard approximates the target weights.

A seed determines the block contents. Each source's documents are shuffled and concatenated into a
word stream, which is repeated for each epoch and split into consecutive blocks.

Running totals and ranks are computed in slices, so neither a source nor the list of sources has to
fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from lakemart.errors import ParameterError
from lakemart.llm.rows import to_keyed_documents, from_keyed_documents
from lakemart.llm.words import first_words, word_count
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import OrderedGroups, position, running_sum
from lakemart.sources.scratch import Scratch

# Cap the block size so an average source gets at least this many blocks, limiting rounding error.
_MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix that exposes its statistics, block layout and output documents."""

    _columns: Sequence[str]
    _rows: DataFrame
    _placed: DataFrame
    _seats: DataFrame
    _spans: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self._seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return each block's document spans: ``n_words`` words starting at ``first_word``."""
        return self._spans.select(
            "shard",
            "block",
            "block_offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and count of words ``taken``."""
        joined = self._placed.join(self._taken().drop("size"), "key", "left").fillna(
            {"taken": 0}
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, once for each epoch in which they are sampled.

        If a source's last block ends mid-document, that copy of the text is truncated to match.
        """
        size, remaining = col("size"), col("left")
        copies = self._rows.join(self._taken(), "key").withColumn(
            "left", explode(sequence("taken", lit(1), -size))
        )
        text = when(remaining < size, first_words(col("text"), remaining)).otherwise(
            col("text")
        )
        return from_keyed_documents(copies.withColumn("text", text), self._columns)

    def _taken(self) -> DataFrame:
        by_document = self._spans.groupBy("key")
        return by_document.agg(
            F.max("size").alias("size"), F.sum("n_words").alias("taken")
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` to sources round-robin, in code point order with nulls last."""
    scratch = Scratch(docs.sparkSession)
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    ranked = OrderedGroups.of(sources, [], ["is_null", "source"], scratch=scratch)
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    weight = lit([float(weight) for weight in weight_cycle])[weight_index]
    return ranked.scan(rank=position()).rows().select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using each ``source``'s ``weight``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the others by weight. Blocks have ``block_words`` words, or fewer if that size is too coarse
    for a small mix. Ties between quotients are broken by source sort order.

    A null source is treated like any other. Null or empty texts and sources without a positive
    weight are never sampled; multiple weights for one source are summed. Each row is a document,
    even with a null or duplicate id. Other columns are passed through, and empty input produces an
    empty mix. The result is deterministic for a given input and seed, regardless of partitioning.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or not share >= 0:
        raise ParameterError(
            "epochs, block and shard sizes must be positive, the share at least 0"
        )
    scratch = Scratch(docs.sparkSession)
    keyed_docs = to_keyed_documents(docs)
    doc_sizes = scratch.store(
        keyed_docs.select(
            "key", "rest.doc_id", "rest.source", word_count(col("text")).alias("size")
        )
    ).withColumn("party", _source_join_key())
    sources = scratch.store(_summarize_sources(doc_sizes, weights, max_epochs))
    total_words, capacity, n_sources = sources.agg(
        F.sum("source_size"), F.sum("capacity"), count_if(col("capacity") > 0)
    ).first()
    budget = float(min(share * (total_words or 0), capacity or 0))
    block_words = max(
        1, min(block_words, int(budget / max(n_sources, 1) / _MIN_BLOCKS_PER_SOURCE))
    )

    words_per_weight = _solve_words_per_weight(sources, budget, capacity or 0, scratch)
    target = least(col("weight") * words_per_weight, "capacity")
    # Round sources at capacity up to whole blocks, so that even a tiny source is allocated one.
    rounded_target = ceil(target / block_words) * block_words
    demand = when(target == col("capacity"), rounded_target).otherwise(target)
    targets = sources.withColumns({"target": target, "votes": demand})
    total_demand = round(targets.agg(F.sum("votes")).first()[0] or 0)
    n_blocks = round(total_demand / block_words)

    doc_offsets = _add_stream_offsets(doc_sizes, targets, seed, scratch)
    # Rounding error is at most half a block per source, which bounds each source's allocation.
    max_blocks = ceil(col("votes") * ((n_blocks + n_sources) / max(total_demand, 1)))
    spans = _block_spans(
        doc_offsets,
        least(max_blocks * block_words, "capacity"),
        block_words,
        max_epochs,
    )
    allocations = _allocate_blocks(
        spans.filter(col("block_offset") == 0), n_blocks, scratch
    )
    allocations = allocations.withColumn("shard", _int_div(col("block"), shard_blocks))
    selected_spans = spans.join(allocations.drop("source"), ["party", "claim"])
    return MixPlan(docs.columns, keyed_docs, doc_offsets, allocations, selected_spans)


def _source_join_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("null"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _summarize_sources(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Compute each source's size, weight and capacity (the most words it can contribute)."""
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_join_key().alias("party")).agg(
        F.sum(weight).alias("weight")
    )
    sources = doc_sizes.groupBy("party").agg(F.sum("size").alias("source_size"))
    capacity = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    weighted_sources = sources.join(source_weights, "party", "left").fillna(
        {"weight": 0.0}
    )
    return weighted_sources.withColumn("capacity", capacity)


def _solve_words_per_weight(
    sources: DataFrame, budget: float, capacity: int, scratch: Scratch
) -> float:
    """Find the scale at which the targets ``min(capacity, scale * weight)`` sum to the budget.

    Sources saturate in order of capacity per unit weight. Each candidate number of saturated
    sources gives a lower bound on the scale, and the bound is exact for the correct number.
    """
    eligible = sources.filter(col("capacity") > 0)
    with_sort_key = eligible.withColumn("order", -col("capacity") / col("weight"))
    running_totals = OrderedGroups.of(
        with_sort_key, [], ["order", "party"], scratch=scratch
    ).scan(
        open_capacity=running_sum(col("capacity")),
        open_weight=running_sum(col("weight")),
    )
    lower_bound = (budget - (capacity - col("open_capacity"))) / col("open_weight")
    return running_totals.rows().agg(F.max(lower_bound)).first()[0] or 0.0


def _add_stream_offsets(
    doc_sizes: DataFrame, targets: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Add each document's source statistics and its ``offset`` in the source's word stream."""
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    ordered = OrderedGroups.of(hashed, [], ["party", "draw", "key"], scratch=scratch)
    running_totals = ordered.scan(end=running_sum(col("size"))).rows()
    doc_starts = scratch.store(
        running_totals.withColumn("start", col("end") - col("size")).drop("draw", "end")
    )
    source_starts = doc_starts.groupBy("party").agg(F.min("start").alias("origin"))
    joined = lookup_join(
        doc_starts, scratch.store(targets.join(source_starts, "party")), ["party"]
    )
    return joined.withColumn("offset", col("start") - col("origin"))


def _block_spans(
    doc_offsets: DataFrame, max_words: Column, block_words: int, max_epochs: int
) -> DataFrame:
    """Split the first ``max_words`` of each source's stream at document and block boundaries."""
    begin = col("begin")
    end = col("end")
    block_begin = col("claim") * block_words
    copies = (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("begin", col("epoch") * col("source_size") + col("offset"))
        .withColumn("end", least(begin + col("size"), max_words))
        .filter(begin < end)
    )
    block_indices = sequence(
        _int_div(begin, block_words), _int_div(end - 1, block_words)
    )
    span_begin = greatest(begin, block_begin)
    return copies.withColumn("claim", explode(block_indices)).withColumns(
        {
            "block_offset": span_begin - block_begin,
            "first_word": span_begin - begin,
            "n_words": least(end, block_begin + block_words) - span_begin,
        }
    )


def _allocate_blocks(
    candidates: DataFrame, n_blocks: int, scratch: Scratch
) -> DataFrame:
    """Select the top candidates by quotient, with their 0-based ``block`` position in the mix."""
    quotient = col("votes") / (2 * col("claim") + 1)
    scored = candidates.select("party", "source", "claim", (-quotient).alias("order"))
    ranked = OrderedGroups.of(scored, [], ["order", "party", "claim"], scratch=scratch)
    selected = ranked.scan(place=position()).rows().filter(col("place") <= n_blocks)
    return selected.select(
        "party", "source", "claim", (col("place") - 1).alias("block")
    )
