"""Packing examples into training sequences under several limits at once.

A sequence may hold only so many tokens, so many segments (pieces of different examples, each
with an attention mask of its own) and so many loss-bearing tokens. That is vector bin packing.
The dot-product heuristic fills one sequence at a time: of the examples that fit whole, it takes
the one whose demand points most in the direction of the room that is left. When none fits, an
example is cut so that the sequence ends up full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequence ids of one partition start at its number times this.
PARTITION_IDS = 2**33
#: Pieces handed back to Spark at a time.
OUTPUT_ROWS = 1000
COLUMNS = ["id", "start", "length", "n_tokens", "sequence_id", "offset", "piece_ids"]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; by default, only tokens are limited."""

    tokens: int = 4096
    segments: int = 2**31
    loss_tokens: int = 4096


class Pool:
    """Examples of which parts still wait for a sequence, in groups that need equally many tokens and loss tokens.

    All examples of a group suit a sequence equally well, so only groups are compared, and there are few of
    them however many short examples wait. ``at`` is the first token of an example that is not packed yet, ``end`` its
    length and ``loss_from`` its first loss-bearing token; all later ones bear loss too.
    """

    def __init__(self, end: np.ndarray, loss_from: np.ndarray, limits: Limits):
        self.end, self.loss_from, self.limits = end.tolist(), np.minimum(loss_from, end).tolist(), limits
        self.at = [0] * len(end)
        self.groups: dict[tuple[int, int], int] = {}
        self.members: list[list[int]] = []
        self.tokens, self.loss, self.waiting = (np.zeros(1024, np.int64) for _ in range(3))
        for i in reversed(range(len(end))):
            self._wait(i)

    def _wait(self, i: int) -> None:
        """Puts what is left of an example into its group."""
        need = self.end[i] - self.at[i], self.end[i] - max(self.at[i], self.loss_from[i])
        if not need[0]:
            return
        group = self.groups.setdefault(need, len(self.members))
        if group == len(self.members):
            self.members.append([])
            if group == len(self.tokens):
                self.tokens, self.loss, self.waiting = (np.append(x, np.zeros_like(x)) for x in (self.tokens, self.loss, self.waiting))
            self.tokens[group], self.loss[group] = need
        self.members[group].append(i)
        self.waiting[group] += 1

    def next_sequence(self, size: int) -> list[tuple[int, int, int]]:
        """Pieces (example, start, length) of one sequence of at most ``size`` tokens."""
        room, segments, room_loss = size, self.limits.segments, self.limits.loss_tokens
        pieces = []
        while room and segments:
            used = len(self.members)
            tokens, loss, waiting = self.tokens[:used], self.loss[:used], self.waiting[:used] > 0
            # The last segment has to fill the sequence; a long example fills one by itself.
            whole = waiting & (tokens <= room) & (loss <= room_loss)
            if segments == 1 or (not pieces and tokens.max(initial=0, where=waiting) >= size):
                whole &= tokens == room
            if whole.any():
                match = tokens * (room / self.limits.tokens**2) + loss * (room_loss / self.limits.loss_tokens**2)
                group = int(np.argmax(np.where(whole, match, -1.0)))
                length = int(tokens[group])
            else:
                longest = np.where(waiting, np.minimum(np.minimum(tokens, room), tokens - loss + room_loss), 0)
                length = int(longest.max(initial=0))
                if not length:
                    break
                group = int(np.argmax(np.where(longest == length, tokens, 0)))
            i = self.members[group].pop()
            self.waiting[group] -= 1
            start = self.at[i]
            pieces.append((i, start, length))
            room, segments = room - length, segments - 1
            room_loss -= max(0, start + length - max(start, self.loss_from[i]))
            self.at[i] += length
            self._wait(i)
        return pieces


def pack(
    examples: DataFrame,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    ids_col: str = "ids",
    loss_from_col: str | None = None,
    pool_tokens: int = 1_000_000,
) -> DataFrame:
    """Packs examples into sequences; one row for each piece, and every token in exactly one.

    ``ids_col`` holds token ids as little-endian unsigned 32-bit integers. Tokens before
    ``loss_from_col`` (a prompt, say) bear no loss; without that column, or where it is null,
    all do. Returns ``id_col``, ``start`` (tokens of the example before the piece), ``length``,
    ``n_tokens`` (of the whole example), ``sequence_id``, ``offset`` (in the sequence) and
    ``piece_ids``.

    Each task packs the examples of its partition as they come, with about ``pool_tokens`` of
    them in memory, so nothing is shuffled and no key can be hot. What is left at the end of a
    partition goes into sequences whose lengths are powers of two, which need no padding.
    Examples without tokens (null or empty ids) have no pieces; repeated rows are packed as
    often as they occur; further columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * PARTITION_IDS
        names: list = []
        ids: list[bytes] = []
        done: list[int] = []
        loss_from: list[int] = []

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, ids, done, loss_from
            before = np.array(done, np.int64)
            pool = Pool(np.array([len(x) // 4 for x in ids], np.int64) - before, np.array(loss_from) - before, limits)
            left, rows = sum(pool.end), []
            while left >= limits.tokens or (last and left):
                size = limits.tokens if left >= limits.tokens else 1 << (left.bit_length() - 1)
                offset = 0
                for i, start, length in pool.next_sequence(size):
                    start += int(before[i])
                    piece = ids[i][4 * start : 4 * (start + length)]
                    rows.append((names[i], start, length, len(ids[i]) // 4, sequence, offset, piece))
                    offset += length
                left -= offset
                sequence += 1
            rest = [i for i, (at, end) in enumerate(zip(pool.at, pool.end)) if at < end]
            done = [int(before[i] + pool.at[i]) for i in rest]
            names, ids, loss_from = [names[i] for i in rest], [ids[i] for i in rest], [loss_from[i] for i in rest]
            for k in range(0, len(rows), OUTPUT_ROWS):
                columns = [pa.array(x) for x in zip(*rows[k : k + OUTPUT_ROWS])]
                yield pa.RecordBatch.from_arrays(columns, names=COLUMNS)

        waiting = 0
        for batch in batches:
            for name, own, loss in zip(*(x.to_pylist() for x in batch.columns)):
                if own:
                    names.append(name)
                    ids.append(own)
                    done.append(0)
                    loss_from.append(loss)
                    waiting += len(own) // 4
                if waiting >= pool_tokens:
                    yield from packed(last=False)
                    waiting = 0
        yield from packed(last=True)

    loss = F.lit(0) if loss_from_col is None else F.coalesce(F.col(loss_from_col), F.lit(0))
    rows = examples.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"), loss.cast("long").alias("loss_from"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"id {kind}, start long, length long, n_tokens long, sequence_id long, offset long, piece_ids binary",
    ).withColumnRenamed("id", id_col)
