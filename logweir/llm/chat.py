"""Format conversations as training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of the turns' token counts. Every window begins
with the conversation's system turn and repeats a few turns of history. An assistant response is a
training target only in the window where it first appears, and is masked wherever it is repeated.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from logweir.llm.chat_template import END, START, escape, format_role_line
from logweir.llm.frames import with_group_rank, sanitize_text
from logweir.llm.tokens import load_tokenizer, broadcast_tokenizer, make_text_encoder
from logweir.operators.joins import left_join_lookup
from logweir.sources.workspace import checkpoint

SEGMENT_TURNS = 256

_WINDOW_SCHEMA = """conv_id long, first_turn long, n_context int, n_new int, text string,
    loss_spans array<struct<start: long, end: long>>, ids array<int>, loss_mask array<boolean>,
    over_budget boolean"""
_WINDOWS_PER_BATCH = 128
_TURN_ORDER = ["turn", "role", "text"]

# A turn's purpose in a segment, in sort order: retained system turn, repeated history, new turn.
_RETAINED, _HISTORY, _OWN = range(3)


class _Turn(NamedTuple):
    """A turn's header, body and footer as text and token IDs. Only the body can be a target."""

    role: str
    texts: tuple[str, str, str]
    ids: tuple[list[int], list[int], list[int]]


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    token_budget: int = 2048,
    history_turns: int = 2,
    segment_turns: int = SEGMENT_TURNS,
    train_end_marker: bool = False,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per training window.

    A window has `n_context` repeated turns followed by `n_new` new turns, which start at index
    `first_turn` of the conversation. It is returned both as `text` with `loss_spans` in code points
    and as `ids` with a `loss_mask`. The start and end markers are added to the vocabulary if missing.
    History is dropped as needed to fit new turns. Turns are never truncated: one that does not fit
    alongside the system turn gets a window flagged `over_budget`. With `train_end_marker`, the end
    marker of an assistant turn is part of the target, so that the model learns when to stop.

    Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows are separate
    turns. Null roles and texts are treated as empty, and rows with a null ID form one conversation.
    A system turn is retained across windows only if it comes first. Other columns are ignored.

    Each task holds `segment_turns` turns at a time, and a window always ends at a segment boundary,
    so conversations of any length are formatted in parallel.
    """
    if not 0 <= history_turns < segment_turns:
        raise ValueError("The history must be shorter than a segment.")
    tokenizer_bc = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(_WINDOW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = None
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (conv_id, segment), segment_rows in groupby(
            rows, itemgetter("conv_id", "segment")
        ):
            encode = encode or _make_turn_encoder(
                load_tokenizer(tokenizer_bc), train_end_marker
            )
            first_turn = segment * segment_turns
            for window in _build_segment_windows(
                list(segment_rows), encode, token_budget, history_turns
            ):
                yield window | {"conv_id": conv_id, "first_turn": first_turn}
                first_turn += window["n_new"]

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = iter_windows(batches)
        while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(window_batch, arrow_schema)

    return (
        _assign_segments(turns, segment_turns, history_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", "purpose", *_TURN_ORDER)
        .mapInArrow(format_partition, schema)
    )


def choose_spans(
    token_counts: Sequence[int],
    is_assistant: Sequence[bool],
    first_new: int,
    token_budget: int,
    history_turns: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (history start, first new turn, end) spans covering the turns from `first_new` onward.

    Every span but the last ends after an assistant turn where possible, so that a prompt stays in
    the same span as its response.
    """
    offsets = [0, *accumulate(token_counts)]
    while first_new < len(token_counts):
        start = min(
            first_new,
            max(
                first_new - history_turns,
                bisect_left(offsets, offsets[first_new + 1] - token_budget),
            ),
        )
        end = max(
            first_new + 1, bisect_right(offsets, offsets[start] + token_budget) - 1
        )
        if end < len(token_counts):
            end = next(
                (
                    boundary
                    for boundary in range(end, first_new, -1)
                    if is_assistant[boundary - 1]
                ),
                end,
            )
        yield start, first_new, end
        first_new = end


def _assign_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a `segment` and replicate it to later segments that need it as context.

    Turns only need to be ranked in conversations that span multiple segments.
    """
    df = turns.select(
        col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn("key", struct("conv_id"))
    long_conversations = (
        df.groupBy("key")
        .agg(count("*").alias("turns"))
        .where(col("turns") > segment_turns)
    )
    with_counts = left_join_lookup(df, checkpoint(long_conversations), ["key"]).drop(
        "key"
    )

    own_segment = f"rank div {segment_turns}"
    last_segment = f"(turns - 1) div {segment_turns}"
    is_system = "rank = 0 AND role = 'system'"
    end_segment = f"IF({is_system}, {last_segment}, least({last_segment}, (rank + {history_turns}) div {segment_turns}))"
    purpose = (
        f"IF(segment = {own_segment}, {_OWN}, IF({is_system}, {_RETAINED}, {_HISTORY}))"
    )
    multi_segment = (
        with_group_rank(
            with_counts.where("turns IS NOT NULL"), ["conv_id"], _TURN_ORDER
        )
        .selectExpr("*", f"explode(sequence({own_segment}, {end_segment})) AS segment")
        .selectExpr("conv_id", *_TURN_ORDER, "segment", f"{purpose} AS purpose")
    )
    single_segment = with_counts.where("turns IS NULL").select("conv_id", *_TURN_ORDER)
    return single_segment.selectExpr(
        "*", "0L AS segment", f"{_OWN} AS purpose"
    ).unionByName(multi_segment)


def _build_segment_windows(
    rows: list[dict],
    encode: Callable[[str, str], _Turn],
    token_budget: int,
    history_turns: int,
) -> Iterator[dict]:
    turns = [encode(row["role"], row["text"]) for row in rows]
    has_new_system_turn = (
        rows[0]["purpose"] == _OWN
        and rows[0]["segment"] == 0
        and turns[0].role == "system"
    )
    system_turns = (
        [turns.pop(0)] if has_new_system_turn or rows[0]["purpose"] == _RETAINED else []
    )
    spans = choose_spans(
        [sum(map(len, turn.ids)) for turn in turns],
        [turn.role == "assistant" for turn in turns],
        sum(row["purpose"] == _HISTORY for row in rows),
        token_budget - sum(len(ids) for turn in system_turns for ids in turn.ids),
        history_turns,
    )
    for start, first_new, end in spans if turns else [(0, 0, 0)]:
        n_context = (
            0
            if has_new_system_turn and first_new == 0
            else len(system_turns) + first_new - start
        )
        window = _render_window([*system_turns, *turns[start:end]], n_context)
        yield window | {"over_budget": len(window["ids"]) > token_budget}


def _render_window(turns: list[_Turn], n_context: int) -> dict:
    parts = []
    loss_spans = []
    ids = []
    loss_mask = []
    char_offset = 0
    for turn_index, turn in enumerate(turns):
        is_target = turn.role == "assistant" and turn_index >= n_context
        for text, part_ids, include_in_loss in zip(
            turn.texts, turn.ids, (False, is_target, False)
        ):
            if include_in_loss:
                loss_spans.append((char_offset, char_offset + len(text)))
            parts.append(text)
            char_offset += len(text)
            ids += part_ids
            loss_mask += [include_in_loss] * len(part_ids)
    counts = {"n_context": n_context, "n_new": len(turns) - n_context}
    return counts | {
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "ids": ids,
        "loss_mask": loss_mask,
    }


def _make_turn_encoder(
    tokenizer: Tokenizer, train_end_marker: bool
) -> Callable[[str, str], _Turn]:
    tokenizer.add_special_tokens([START, END])
    # Encode any other special tokens that appear in the input as ordinary text.
    tokenizer.encode_special_tokens = True
    encode_text, (start_id, end_id) = make_text_encoder(tokenizer), map(
        tokenizer.token_to_id, (START, END)
    )

    def encode(role: str, text: str) -> _Turn:
        header = format_role_line(role)
        body = escape(text)
        header_ids = [start_id, *encode_text(header)]
        body_ids = encode_text(body)
        footer_ids = encode_text("\n")
        if train_end_marker:
            texts = (body + END, "\n")
            ids = ([*body_ids, end_id], footer_ids)
        else:
            texts = (body, END + "\n")
            ids = (body_ids, [end_id, *footer_ids])
        return _Turn(role, (START + header, *texts), (header_ids, *ids))

    return encode
