"""Packing documents into sequences that each hold the sources in their target proportions.

Every source has a queue of tokens, and the queues take turns by deficit round-robin. In each cycle
a queue's credit grows by its *quantum*, its share of one window. It hands over as many whole tokens
as it has credit for, and carries the deficit into the next cycle. The stream that results is cut
into sequences, so only the very last one needs padding.

Nothing has to run in order for this. After ``n`` cycles a queue has handed over
``floor(n * quantum)`` tokens, so a task can tell every deficit at any point of the stream from the
quanta alone, and the deficits carry across partitions exactly as they do across windows.

That takes a list of the queues in every task, so only a bounded number of sources are listed. All
others feed one shared queue through a second round-robin, where each has its own quantum and
deficit too. Their turns are rows, which a running sum lays end to end, so they may be any number.

Documents that come in the order of a curriculum are packed in *phases*, one after the other in the
same stream. Each phase has quanta of its own, so the shift between sources survives the packing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from milepost.llm.arrays import (
    counts_to_offsets,
    is_group_end,
    is_group_start,
    ragged_indices,
    slice_batches,
)
from milepost.llm.corpus import (
    SOURCE_KEY,
    join_attributes,
    materialize,
    source_key,
    with_offsets,
)
from milepost.llm.tokens import Encoder
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join

# Credit is counted in these parts of a token, so that all arithmetic is exact.
CREDIT_SCALE = 1 << 16
ENCODE_BATCH_BYTES = 1 << 24


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Queues with so many ``tokens``, whose credit grows by their ``quanta`` in each cycle.

    They fill the stream from the place ``origin`` on.
    """

    tokens: np.ndarray
    quanta: np.ndarray
    origin: int = 0

    def served(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """How many tokens a queue has handed over after so many cycles."""
        tokens = self.tokens[queue]
        quantum = self.quanta[queue]
        busy = np.minimum(cycles, tokens * CREDIT_SCALE // quantum + 1)
        return np.minimum(busy * quantum // CREDIT_SCALE, tokens)

    def cycle_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The cycle in which a queue hands over the token at this place in it."""
        return ((token + 1) * CREDIT_SCALE - 1) // self.quanta[queue]

    def turns(
        self, queue: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Cut stretches of queues into turns: the stretch, start, end and place in the stream."""
        first = self.cycle_of(queue, starts)
        row, turn = ragged_indices(
            np.minimum(self.cycle_of(queue, ends - 1) - first + 1, ends - starts)
        )
        queue, starts, ends = queue[row], starts[row], ends[row]
        # A quantum of less than a token sits out cycles, and then hands over one.
        cycle = np.maximum(first[row] + turn, self.cycle_of(queue, starts + turn))
        before = self.served(queue, cycle)
        starts = np.maximum(before, starts)
        ends = np.minimum(self.served(queue, cycle + 1), ends)
        others = range(len(self.tokens))
        earlier = sum(self.served(other, cycle + (other < queue)) for other in others)
        return row, starts, ends, self.origin + earlier + starts - before


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    window_sequences: int = 1,
    end_id: int = 0,
    most_queues: int = 64,
    seed: int = 0,
    order: Column | None = None,
    phases: int = 8,
) -> DataFrame:
    """Cut the token ids of all documents, each closed by ``end_id``, into pieces of sequences.

    ``weights`` are the target proportions by source. The target of a source that it does not name
    is its share of the tokens. Without weights that holds for all, so that all queues last to the
    end; those beyond the ``most_queues`` largest take their turns within the shared queue. When a
    queue runs out, the others go on in their proportions, so every token is packed.

    A window is ``window_sequences`` sequences. Set it to the size of a training batch to hold the
    proportions per batch, with longer pieces. Queues are shuffled by the ``seed``.

    With an ``order``, queues keep it instead, with nulls first and ties by ``doc_id``. It is cut
    between documents into ``phases`` of about equal tokens, and shares are taken within each.

    Rows that repeat an id are meant as further epochs: each is packed, as another ``copy``, after
    the earlier copies of its queue. A null or empty text is just ``end_id``.

    Gives for each piece ``doc_id``, ``copy``, ``source``, ``doc_tokens``, its ``start`` in the
    document, its ``length``, its ``sequence_id`` and ``offset`` there, and its ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("Weights must be positive, since every document is packed.")
    if phases < 1:
        raise ValueError("There must be at least one phase.")
    rank = lit(0) if order is None else order
    encoded = _encode(docs.filter("doc_id IS NOT NULL"), rank, tokenizer_file, end_id)
    wanted = {source_key(source): weight for source, weight in (weights or {}).items()}
    own = _select_dedicated_sources(encoded, list(wanted), most_queues)
    found = array_position(lit(own).cast("array<string>"), col("source_key"))
    queue = pmod(found - 1, lit(len(own) + 1)).alias("queue")

    rows = encoded.select(
        "row", "doc_id", "rank", "digest", "doc_tokens", "source_key", queue
    )
    rows = (
        rows.withColumn("phase", lit(0))
        if order is None
        else _assign_phases(rows, phases)
    )
    copies = materialize(
        with_offsets(rows, ["doc_id"], ["rank", "digest", "row"], "1", "copy")
    )
    shuffled = copies.withColumn("lot", xxhash64("doc_id", lit(seed)))
    turn = ["rank", "copy", "lot", "doc_id"]
    queued = with_offsets(
        shuffled, ["phase", "source_key"], turn, "doc_tokens", "ahead"
    )
    robins = _build_schedulers(rows, own, wanted, length * window_sequences)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20, "ids"):
            for phase in pc.unique(batch["phase"]).to_pylist():
                yield _split_into_pieces(
                    batch.filter(pc.equal(batch["phase"], phase)), robins[phase], length
                )

    places = _assign_queue_ranges(queued, robins, len(own), length * window_sequences)
    placed = join_attributes(encoded.drop("rank"), places, "inner", "row")
    return placed.drop("row", "digest", "source_key").mapInArrow(
        cut,
        "doc_id bigint, copy bigint, source string, doc_tokens bigint, start bigint, "
        "length bigint, sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Each ``sequence_id`` with its padded ``ids``, and the ``offsets`` of its pieces."""
    listed = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    joined = expr("aggregate(pieces.ids, binary(''), (ids, more) -> concat(ids, more))")
    padded = rpad(joined, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids")
    whole = pieces.groupBy("sequence_id").agg(listed)
    return whole.select("sequence_id", padded, col("pieces.offset").alias("offsets"))


def _encode(
    docs: DataFrame, rank: Column, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Store each row's ids, in two bytes each if they fit. Executors need no tokenizer file."""
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            encoder = encoder or Encoder(definition.value)
            dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
            each = encoder.encode([part["text"] for part in slice_batches([batch])])
            packed = (np.append(ids, end_id).astype(dtype).tobytes() for ids in each)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "doc_tokens", pa.array([len(ids) + 1 for ids in each], pa.int64())
                )
                .append_column("ids", pa.array(packed, pa.binary()))
            )

    texts = docs.select("doc_id", "source", "text", rank.alias("rank")).selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "rank",
        "xxhash64(source, text) AS digest",
        "coalesce(text, '') AS text",
    )
    added = "bigint(NULL) AS doc_tokens", "binary(NULL) AS ids"
    encoded = texts.mapInArrow(
        encode, texts.selectExpr("* EXCEPT (text)", *added).schema
    )
    return materialize(
        encoded.selectExpr("*", SOURCE_KEY, "monotonically_increasing_id() AS row")
    )


def _select_dedicated_sources(
    encoded: DataFrame, wanted: Sequence[str], most: int
) -> list[str]:
    """The sources that get a queue of their own. One more queue, the last, is for all others."""
    sizes = encoded.groupBy("source_key").agg(F.sum("doc_tokens").alias("tokens"))
    if wanted:
        listed = sizes.filter(col("source_key").isin(*wanted))
    else:
        listed = sizes.orderBy(desc("tokens"), "source_key").limit(most)
    return sorted(row.source_key for row in listed.collect())


def _assign_phases(rows: DataFrame, phases: int) -> DataFrame:
    """Add each row's ``phase``, and turn its ``rank`` into the number of tokens before it."""
    total = rows.agg(F.sum("doc_tokens")).first()[0] or 1
    ranked = with_offsets(
        rows, [], ["rank", "doc_id", "digest", "row"], "doc_tokens", "rank"
    )
    return materialize(ranked.selectExpr("*", f"rank * {phases} DIV {total} AS phase"))


def _build_schedulers(
    rows: DataFrame, own: Sequence[str], wanted: Mapping[str, float], window: int
) -> dict[int, RoundRobinScheduler]:
    """The order of service in each phase that has rows."""
    sizes = defaultdict(lambda: np.zeros(len(own) + 1, np.int64))
    for phase, queue, tokens in (
        rows.groupBy("phase", "queue").sum("doc_tokens").collect()
    ):
        sizes[phase][queue] = tokens

    robins, origin = {}, 0
    for phase, tokens in sorted(sizes.items()):
        shares = tokens / tokens.sum()
        if wanted and own:
            named = np.array([wanted[key] for key in own])
            shares[:-1] = (1 - shares[-1]) * named / named.sum()
        quanta = np.array(
            [max(math.ceil(share * window * CREDIT_SCALE), 1) for share in shares]
        )
        robins[phase] = RoundRobinScheduler(tokens, quanta, origin)
        origin += int(tokens.sum())
    return robins


def _assign_queue_ranges(
    queued: DataFrame,
    robins: Mapping[int, RoundRobinScheduler],
    shared: int,
    window: int,
) -> DataFrame:
    """The ``stretches`` that each row fills in its queue: one, or one a turn in the ``shared``."""
    about = ["row", "copy", "phase", "queue"]
    whole = "array(struct(ahead, doc_tokens AS size)) AS stretches"
    if not any(robin.tokens[shared] for robin in robins.values()):
        return queued.selectExpr(*about, whole)

    queued = materialize(queued)
    turns = _split_into_turns(queued.filter(f"queue = {shared}"), robins, window)
    turns = turns.select(*about, "cycle", "source_key", "start", "size")
    laid = with_offsets(
        turns, ["phase"], ["cycle", "source_key", "start"], "size", "ahead"
    )
    cut = summarize(
        laid, about, stretches="sort_array(collect_list(struct(ahead, size)))"
    )
    return (
        queued.filter(f"queue < {shared}")
        .selectExpr(*about, whole)
        .union(materialize(cut))
    )


def _split_into_turns(
    rows: DataFrame, robins: Mapping[int, RoundRobinScheduler], window: int
) -> DataFrame:
    """Cut rows as ``RoundRobin.turns`` does: each ``cycle``, ``start`` in the source, ``size``."""

    def cycle_of(token: str) -> str:
        return f"((({token} + 1) * {CREDIT_SCALE} - 1) DIV quantum)"

    totals = ", ".join(
        f"{phase}L, {robin.tokens.sum()}L" for phase, robin in robins.items()
    )
    quantum = f"ceil(sum(doc_tokens) / map({totals})[phase] * {window * CREDIT_SCALE})"
    quanta = materialize(summarize(rows, ["phase", "source_key"], quantum=quantum))
    first = cycle_of("ahead")
    last = cycle_of("ahead + doc_tokens - 1")
    return (
        salted_join(rows, quanta, ["phase", "source_key"])
        .selectExpr(
            "*",
            f"explode(sequence(0, least({last} - {first}, doc_tokens - 1))) AS turn",
        )
        .selectExpr(
            "*", f"greatest({first} + turn, {cycle_of('ahead + turn')}) AS cycle"
        )
        .selectExpr(
            "*",
            f"greatest(cycle * quantum DIV {CREDIT_SCALE}, ahead) AS start",
            f"least((cycle + 1) * quantum DIV {CREDIT_SCALE}, ahead + doc_tokens) AS end",
        )
        .selectExpr("*", "end - start AS size")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, robin: RoundRobinScheduler, length: int
) -> pa.RecordBatch:
    queue, tokens = (batch[name].to_numpy() for name in ("queue", "doc_tokens"))
    owner, _ = ragged_indices(pc.list_value_length(batch["stretches"]).to_numpy())
    ahead, sizes = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    stretch, starts, ends, places = robin.turns(queue[owner], ahead, ahead + sizes)
    in_batch = counts_to_offsets(ends - starts)
    row = owner[stretch]
    starts = in_batch[:-1]
    ends = in_batch[1:]

    # Turns of a document that follow each other directly are one run, which sequences then cut.
    opens = is_group_start(row, places - starts)
    row = row[opens]
    places = places[opens]
    sizes = ends[is_group_end(opens)] - starts[opens]
    run, part = ragged_indices((places + sizes - 1) // length - places // length + 1)
    sequence = places[run] // length + part
    offsets = np.maximum(places[run] - sequence * length, 0)
    sizes = np.minimum((places + sizes)[run] - sequence * length, length) - offsets

    stored = b"".join(batch["ids"].to_pylist())
    bounds = counts_to_offsets(sizes)
    ids = np.frombuffer(stored, f"<u{len(stored) // bounds[-1]}").astype("<u4")
    buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]
    about = batch.select(["doc_id", "copy", "source", "doc_tokens"]).take(row[run])
    return pa.record_batch(
        {
            **dict(zip(about.column_names, about.columns)),
            "start": bounds[:-1] - counts_to_offsets(tokens)[row[run]],
            "length": sizes,
            "sequence_id": sequence,
            "offset": offsets,
            "ids": pa.BinaryArray.from_buffers(pa.binary(), len(sizes), buffers),
        }
    )
