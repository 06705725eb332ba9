"""Render conversations as training text after a minimum-cost repair of their role sequence.

Chat logs can contain consecutive user messages, missing or incorrect roles, and unanswered
questions. These are repaired by merging messages, relabelling them or inserting empty turns.
No text is dropped.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from folioflow.llm.batches import make_row_udf
from folioflow.llm.documents import text_or_empty
from folioflow.llm.turn_automaton import (
    START_ROLE,
    TurnAutomaton,
    TurnRules,
    min_plus_product,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.sequences import Sequences, cumulative
from folioflow.sources.workspace import materialize

PART_MESSAGES = 1_000

_COUNT_COLUMNS = (
    "n_messages",
    "n_turns",
    "n_merged",
    "n_relabelled",
    "n_inserted",
    "repair_cost",
)
_RENDERED_SCHEMA = (
    "text STRING, trained_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
    + ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
)
_COST_MATRIX_TYPE = "ARRAY<ARRAY<DOUBLE>>"
_PART_KEY_COLUMNS = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. `separator` joins merged messages.

    `marker` is the prefix of the template's special tokens. Inside a message it is replaced with
    `escaped_marker`, so message content cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    marker: str = "<|"
    escaped_marker: str = "< |"
    trained_role: str = "assistant"


def format_conversations(
    messages: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, the rendered `text`, `trained_spans` (code point ranges of the
    trained role's messages), the message, turn and edit counts, and `repair_cost`. Each
    conversation produces one row unless it exceeds `part_messages` messages. Longer ones are still
    repaired as a whole, but returned as zero-indexed parts that concatenate to the full text.

    Messages are deduplicated and sorted by turn, role and text, with nulls first. Null text is
    treated as empty, a null role as unknown, and rows with a null `conv_id` as one conversation.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    if part_messages < 2:
        raise ValueError("part_messages must be at least 2.")
    automaton = TurnAutomaton(rules)
    rows = messages.select(
        struct("conv_id").alias("conversation"),
        struct(
            col("turn").cast("long").alias("turn"),
            make_valid_utf8(col("role").cast("string")).alias("role"),
            make_valid_utf8(text_or_empty()).alias("text"),
        ).alias("message"),
    )
    long_conversations = materialize(
        rows.groupBy("conversation").count().where(col("count") > part_messages)
    )
    if long_conversations.isEmpty():
        parts = _group_as_single_part(rows)
    else:
        with_counts = skew_aware_join(
            rows, long_conversations, ["conversation"], spread_by="message"
        )
        split_parts = _split_into_parts(
            with_counts.where("count IS NOT NULL"), automaton, part_messages
        )
        parts = _group_as_single_part(with_counts.where("count IS NULL")).unionByName(
            split_parts
        )
    render_udf = make_row_udf(partial(_render, automaton, template), _RENDERED_SCHEMA)
    rendered = render_udf("messages.role", "messages.text", "entry", "end")
    return parts.withColumn("rendered", rendered).select(
        "conversation.*", "part", "rendered.*"
    )


def _group_as_single_part(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conversation").agg(
        lit(0).cast("long").alias("part"),
        sort_array(collect_set("message")).alias("messages"),
    )
    return _with_default_boundary_states(grouped)


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": lit(0), "end": lit(None).cast("int")})


def _split_into_parts(
    rows: DataFrame, automaton: TurnAutomaton, part_size: int
) -> DataFrame:
    """Split conversations into parts of `part_size` messages with their optimal boundary states."""
    sequences = Sequences(["conversation"], ["message"])
    parts = materialize(
        sequences.scan_ranges(rows.distinct(), position=cumulative.count())
        .groupBy("conversation", expr(f"(position - 1) DIV {part_size}").alias("part"))
        .agg(sort_array(collect_list("message")).alias("messages"))
    )
    cost_udf = make_row_udf(
        lambda roles: min_plus_product(_get_cost_matrices(automaton, roles)).tolist(),
        _COST_MATRIX_TYPE,
    )
    part_costs = parts.select(
        *_PART_KEY_COLUMNS, cost_udf("messages.role").alias("costs")
    )
    return parts.join(
        _compute_boundary_states(part_costs, automaton, part_size), _PART_KEY_COLUMNS
    )


def _compute_boundary_states(
    parts: DataFrame, automaton: TurnAutomaton, group_size: int
) -> DataFrame:
    """Compute each part's `entry` and `end` states from the `costs` matrices.

    Conversations with more than `group_size` parts are solved recursively by tree aggregation.
    """
    groups = materialize(
        parts.groupBy("conversation", expr(f"part DIV {group_size}").alias("group"))
        .agg(sort_array(collect_list(struct("part", "costs")))["costs"].alias("steps"))
        .withColumnRenamed("group", "part")
    )
    if groups.where("part > 0").isEmpty():
        with_states = _with_default_boundary_states(groups)
    else:
        cost_udf = make_row_udf(
            lambda matrices: min_plus_product(np.array(matrices)).tolist(),
            _COST_MATRIX_TYPE,
        )
        group_costs = groups.select(
            *_PART_KEY_COLUMNS, cost_udf("steps").alias("costs")
        )
        with_states = groups.join(
            _compute_boundary_states(group_costs, automaton, group_size),
            _PART_KEY_COLUMNS,
        )

    def get_state_pairs(
        matrices: list, entry: int, end: int | None
    ) -> list[tuple[int, int | None]]:
        return list(
            pairwise(
                [*automaton.cheapest_path(np.array(matrices), entry, end)[:-1], end]
            )
        )

    states = make_row_udf(get_state_pairs, "ARRAY<STRUCT<entry: INT, end: INT>>")(
        "steps", "entry", "end"
    )
    return with_states.select(
        *_PART_KEY_COLUMNS, posexplode(states).alias("at", "states")
    ).selectExpr("conversation", f"part * {group_size} + at AS part", "states.*")


def _get_cost_matrices(
    automaton: TurnAutomaton, roles: list[str | None]
) -> list[np.ndarray]:
    return [automaton.costs[automaton.known_role(role)] for role in roles]


class _TranscriptBuilder:
    """Builder for a part's text. `role` is the role of the turn left open by the previous part."""

    def __init__(self, template: ChatTemplate, role: str) -> None:
        self.template, self.role = template, role
        self.pieces: list[str] = []
        self.trained_spans: list[tuple[int, int]] = []
        self.length = self.turns = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def open_turns(self, *roles: str) -> None:
        for role in roles:
            if self.role != START_ROLE:
                self.write(self.template.closing)
            self.write(self.template.opening.replace("{role}", role))
            self.role, self.turns = role, self.turns + 1

    def say(self, message: str) -> None:
        start = self.length
        self.write(message.replace(self.template.marker, self.template.escaped_marker))
        if message and self.role == self.template.trained_role:
            self.trained_spans.append((start, self.length))


def _render(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    roles: list[str | None],
    texts: list[str],
    entry: int,
    end: int | None,
) -> dict:
    path = automaton.cheapest_path(_get_cost_matrices(automaton, roles), entry, end)
    transcript = _TranscriptBuilder(template, automaton.states[entry])
    counts = Counter()
    for role, text, (state, next_state) in zip(roles, texts, pairwise(path)):
        transition = automaton.moves[automaton.known_role(role)][state][next_state]
        if transition.merged:
            transcript.write(template.separator)
        else:
            transcript.open_turns(*transition.inserted, automaton.states[next_state])
        transcript.say(text)
        counts["n_merged"] += transition.merged
        counts["n_relabelled"] += transition.relabelled
        counts["n_inserted"] += len(transition.inserted)
        counts["repair_cost"] += transition.cost
    if end is None:
        closing_roles = automaton.endings[path[-1]]
        transcript.open_turns(*closing_roles)
        transcript.write(template.closing)
        counts["n_inserted"] += len(closing_roles)
        counts["repair_cost"] += automaton.rules.insert_cost * len(closing_roles)
    return {
        "text": "".join(transcript.pieces),
        "trained_spans": transcript.trained_spans,
        "n_messages": len(texts),
        "n_turns": transcript.turns,
        **counts,
    }
