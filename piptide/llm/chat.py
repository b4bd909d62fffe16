"""Format chats as training text: repair role sequences at minimum cost, then render the turns with a template.

The repair is a shortest path through the automaton of valid turns. A conversation too long for one task is split into
parts, each summarised by a matrix of costs between its entry and exit states. Running the same search over those
matrices determines the boundary states, so the per-part repairs combine into a globally optimal repair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import from_arrow_schema

from piptide.errors import SettingError
from piptide.functions.sql import aggregate, extend, project
from piptide.llm.batches import SLICE_BYTES, spans
from piptide.llm.joins import broadcast_if_small
from piptide.llm.turn_automaton import (
    END_STATE,
    START_STATE,
    TurnAutomaton,
    TurnRules,
    compose_steps,
)
from piptide.operators.ranking import with_rank
from piptide.sources.workspace import materialize

TURNS_PER_PART = 1024
_TURN_SORT_COLUMNS = ("turn", "role", "digest")
_PART_KEYS = ("conv_id", "part")
_SINGLE_PART_STATES = {"state_before": str(START_STATE), "state_after": str(END_STATE)}
_COUNT_COLUMNS = ("turns", "cost", "merges", "relabels", "insertions")
_MESSAGE_TYPE = pa.struct(
    {
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "inserted": pa.bool_(),
    }
)
_RENDERED_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_PART_KEYS, *_COUNT_COLUMNS), pa.int64()),
        "text": pa.string(),
        "messages": pa.list_(_MESSAGE_TYPE),
    }
)
# Memory overhead of one turn as Python objects, excluding its text.
_BYTES_PER_TURN = 400


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix, message suffix and separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"


class _RenderBuffer:
    """Accumulates rendered text and records the offsets of each message's content."""

    def __init__(self, template: ChatTemplate, inside_message: bool):
        self.template = template
        self.inside_message = inside_message
        self.pieces = []
        self.length = 0
        self.messages = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def add_message(self, role: str, text: str = "", inserted: bool = False) -> None:
        self.write(
            self.template.closing * self.inside_message
            + self.template.opening.format(role=role)
        )
        self.inside_message = True
        self.messages.append(
            {
                "role": role,
                "start": self.length,
                "end": self.length + len(text),
                "inserted": inserted,
            }
        )
        self.write(text)

    def extend_message(self, role: str, text: str) -> None:
        if not self.messages:
            self.messages.append({"role": role, "start": 0, "inserted": False})
        self.write(self.template.between_merged + text)
        self.messages[-1]["end"] = self.length


def _render_part(part: dict, automaton: TurnAutomaton, template: ChatTemplate) -> dict:
    turns = part["turns"]
    entry_state = part["state_before"]
    exit_state = part["state_after"]
    cost, states = automaton.cheapest_states(
        [automaton.step(turn["role"]) for turn in turns], entry_state, exit_state
    )
    buffer = _RenderBuffer(template, entry_state != START_STATE)
    merges = 0
    relabels = 0
    for turn, prev_state, state in zip(turns, [entry_state, *states], states):
        role = automaton.roles[state]
        roles_to_insert = automaton.bridges[prev_state, state]
        for inserted_role in roles_to_insert or ():
            buffer.add_message(inserted_role, inserted=True)
        (buffer.extend_message if roles_to_insert is None else buffer.add_message)(
            role, turn["text"]
        )
        merges = merges + (roles_to_insert is None)
        relabels = relabels + (role != automaton.known_role(turn["role"]))
    if exit_state == END_STATE:
        for inserted_role in automaton.closings[states[-1]]:
            buffer.add_message(inserted_role, inserted=True)
        buffer.write(template.closing)
    counts = (
        len(turns),
        int(cost),
        merges,
        relabels,
        sum(message["inserted"] for message in buffer.messages),
    )
    return (
        part
        | dict(zip(_COUNT_COLUMNS, counts))
        | {"text": "".join(buffer.pieces), "messages": buffer.messages}
    )


def _render_batches(
    batches: Iterator[pa.RecordBatch], **how: TurnAutomaton | ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch["turns"]
        turn_bytes = (
            pc.binary_length(turns.flatten().field("text")).to_numpy() + _BYTES_PER_TURN
        )
        for span in spans(
            np.bincount(turns.value_parent_indices(), turn_bytes, len(batch)),
            SLICE_BYTES,
        ):
            parts = batch[span].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_render_part(part, **how) for part in parts], _RENDERED_SCHEMA
            )


def _collect_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns_expr = f"sort_array(array_distinct(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)}, text))))"
    return aggregate(turns, *_PART_KEYS, turns=sorted_turns_expr)


def _compute_boundary_states(
    parts: DataFrame, max_parts: int, fan_in: int, automaton: TurnAutomaton
) -> DataFrame:
    """Compute each part's entry and exit state from its `costs` matrix, recursing over groups of consecutive parts."""
    shape = (-1, len(automaton.roles), len(automaton.roles))

    @udf("ARRAY<DOUBLE>", useArrow=True)
    def compose_costs(matrices):
        return compose_steps(np.reshape(list(matrices), shape)).ravel().tolist()

    @udf("ARRAY<INT>", useArrow=True)
    def find_boundary_states(matrices, entry_state, exit_state):
        return [
            entry_state,
            *automaton.cheapest_states(
                np.reshape(list(matrices), shape), entry_state, exit_state
            )[1][:-1],
            exit_state,
        ]

    members = project(
        parts, "conv_id", member="struct(part, costs)", part=f"part DIV {fan_in}"
    )
    groups = materialize(
        aggregate(
            members, *_PART_KEYS, matrices="sort_array(collect_list(member)).costs"
        ),
        "chat-costs",
    )
    if max_parts <= fan_in:
        groups = extend(groups, **_SINGLE_PART_STATES)
    else:
        group_costs = groups.select(
            *_PART_KEYS, compose_costs("matrices").alias("costs")
        )
        groups = groups.join(
            _compute_boundary_states(
                group_costs, math.ceil(max_parts / fan_in), fan_in, automaton
            ),
            list(_PART_KEYS),
        )
    states = groups.select(
        *_PART_KEYS,
        find_boundary_states("matrices", *_SINGLE_PART_STATES).alias("states"),
    )
    exploded = extend(states, n="explode(sequence(0, size(states) - 2))")
    return project(
        exploded,
        "conv_id",
        part=f"part * {fan_in} + n",
        state_before="states[n]",
        state_after="states[n + 1]",
    )


def _split_long_conversations(
    turns: DataFrame, max_turns: int, part_turns: int, automaton: TurnAutomaton
) -> DataFrame:
    @udf("ARRAY<DOUBLE>", useArrow=True)
    def compute_costs(roles):
        return compose_steps(map(automaton.step, roles)).ravel().tolist()

    ranked = with_rank(turns.distinct(), ["conv_id"], _TURN_SORT_COLUMNS, "place")
    parts = materialize(
        _collect_turns_by_part(extend(ranked, part=f"(place - 1) DIV {part_turns}")),
        "chat-parts",
    )
    part_costs = parts.select(*_PART_KEYS, compute_costs("turns.role").alias("costs"))
    return parts.join(
        _compute_boundary_states(
            part_costs, math.ceil(max_turns / part_turns), part_turns, automaton
        ),
        list(_PART_KEYS),
    )


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render the conversations in `turns` (conv_id, turn, role, text) without dropping or truncating text.

    Returns one row per conversation and `part` of up to `part_turns` turns. Concatenating the parts' `text` in order
    gives the full conversation. For loss masking, `messages` holds each message's role, whether it was inserted, and
    the zero-based character range of its content. The other columns count turns, cost, merges, relabels and insertions.

    Turns are ordered by `turn` (nulls first), then by role and a digest of the text. Duplicate rows count once. Null
    text is treated as empty, a null or unknown role is replaced with the lowest-cost role, and rows with a null conv_id
    are dropped. Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    if part_turns < 2:
        raise SettingError(f"A part needs room for at least 2 turns, not {part_turns}")
    automaton = TurnAutomaton(rules)
    cleanup_exprs = {
        "role": "make_valid_utf8(role)",
        "text": "make_valid_utf8(coalesce(text, ''))",
    }
    turns = project(turns, "turn", conv_id="bigint(conv_id)", **cleanup_exprs).where(
        "conv_id IS NOT NULL"
    )
    turns = extend(turns, digest="unhex(md5(text))")

    long_chats = materialize(
        aggregate(turns, "conv_id", size="count(*)").where(f"size > {part_turns}"),
        "long-chats",
    )
    long_ids = broadcast_if_small(long_chats.select("conv_id"))
    max_turns = aggregate(long_chats, most="max(size)").first().most
    parts = extend(
        _collect_turns_by_part(
            extend(turns.join(long_ids, "conv_id", "left_anti"), part="0L")
        ),
        **_SINGLE_PART_STATES,
    )
    if max_turns:
        parts = parts.unionByName(
            _split_long_conversations(
                turns.join(long_ids, "conv_id"), max_turns, part_turns, automaton
            )
        )
    return parts.mapInArrow(
        partial(_render_batches, automaton=automaton, template=template),
        from_arrow_schema(_RENDERED_SCHEMA),
    )
