"""Chat formatting: render conversation turns as text segments with a training loss mask.

:class:`TurnOrder` and :class:`Template` are plain data that is compiled into built-in column
expressions. Text is shuffled once. Long conversations are split into parts that run in parallel.
"""

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm.texts import sanitize_text
from moodwire.operators import joins, ordering

TURNS_PER_PART = 1024

_MAX_TURN = 2**63 - 1
_ROLE_SLOT = "{role}"


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine over roles: ``transitions[state][role]`` is the next state."""

    start: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: tuple[str, ...]

    @property
    def states(self) -> list[str]:
        targets = (
            state
            for outgoing in self.transitions.values()
            for state in outgoing.values()
        )
        return sorted({self.start, *self.transitions, *targets})


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, with loss flags for the text and the suffix."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines how conversations are rendered.

    ``other_role`` is the fallback for roles not in ``roles``; its prefix has a ``{role}``
    placeholder. Every marker must contain one of the ``control_strings``. To prevent turn
    injection, control strings in a turn's text have ``escape`` inserted after their first
    character, and ``escape`` itself is doubled.
    """

    begin: str
    roles: Mapping[str, RoleFormat]
    other_role: RoleFormat
    control_strings: tuple[str, ...]
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1:
            raise ValueError("The escape must be one character")
        if any(
            len(control) < 2 or self.escape in control
            for control in self.control_strings
        ):
            raise ValueError(
                "Control strings need two characters or more, and not the escape"
            )
        before_role, _, after_role = self.other_role.prefix.partition(_ROLE_SLOT)
        markers = [before_role, after_role, self.other_role.suffix]
        markers += [
            marker
            for form in self.roles.values()
            for marker in (form.prefix, form.suffix)
        ]
        for marker in markers:
            if not any(control in marker for control in self.control_strings):
                raise ValueError(f"The marker {marker!r} holds no control string")


ALTERNATING = TurnOrder(
    start="start",
    transitions={
        "start": {"system": "instructions", "user": "question"},
        "instructions": {"user": "question"},
        "question": {"assistant": "answer"},
        "answer": {"user": "question", "tool": "tool result"},
        "tool result": {"assistant": "answer", "tool": "tool result"},
    },
    accepting=("answer",),
)

INSTRUCT = Template(
    begin="<s>",
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat("[REPLY] ", "</s>", loss=True),
    },
    other_role=RoleFormat("[ROLE]{role}[TEXT] ", " [/TEXT]"),
    control_strings=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [ROLE] [TEXT] [/TEXT]".split()
    ),
)


def format_parts(
    turns: DataFrame,
    template: Template = INSTRUCT,
    order: TurnOrder = ALTERNATING,
    mask_invalid: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A part is a chunk of up to ``turns_per_part`` consecutive rows of one conversation. Returns one
    row per part with ``conv_id``, zero-based ``part_no``, ``n_parts``, ``n_turns`` and
    ``segments``, where each segment has a ``text`` and a ``loss`` flag. ``valid`` and ``problem``
    hold the result of validating the whole conversation against ``order``. Invalid conversations
    are still formatted; set ``mask_invalid`` to exclude them from the loss.

    Null texts and roles are treated as empty, null turns sort last, and null ids form one
    conversation. Ties on turn are broken by role and text, and duplicate rows are kept. Empty
    input yields an empty result.
    """
    assigned_df = _assign_parts(turns, turns_per_part)
    parts_df = assigned_df.groupBy("part").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )

    is_valid = F.col("problem").isNull()
    is_trainable = is_valid if mask_invalid else F.lit(True)
    begin_marker = F.when(F.col("part_no") == 0, template.begin).otherwise("")
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: _emit(turn, template, is_trainable))
    )
    segments = F.array_prepend(turn_segments, _segment(begin_marker, F.lit(False)))
    return parts_df.join(_validate_turn_order(assigned_df, order), "part").select(
        "part.conv_id",
        "part_no",
        "n_parts",
        F.size("turns").cast("bigint").alias("n_turns"),
        is_valid.alias("valid"),
        "problem",
        F.filter(segments, lambda segment: segment["text"] != "").alias("segments"),
    )


def join_parts(parts_df: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, with its ``segments`` and concatenated ``text``.

    Only multi-part conversations are shuffled again. Each conversation must fit in a single row;
    if one might not, write the parts directly instead.
    """
    columns = ["conv_id", "n_turns", "valid", "problem", "segments"]
    merged_df = (
        parts_df.filter("n_parts > 1")
        .groupBy("conv_id", "valid", "problem")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.flatten(_collect_sorted("part_no", "segments")["segments"]).alias(
                "segments"
            ),
        )
    )
    conversations_df = (
        parts_df.filter("n_parts = 1").select(columns).union(merged_df.select(columns))
    )
    return conversations_df.withColumn("text", F.array_join("segments.text", ""))


def parse(text: Column | str, template: Template = INSTRUCT) -> Column:
    """Parse formatted text back into turns, each with its original ``role`` and ``text``."""
    role_formats = [*template.roles.values(), template.other_role]
    any_turn_pattern = "(?s)" + "|".join(map(_turn_pattern, role_formats))

    def parse_turn(turn: Column) -> Column:
        def strip_markers(form: RoleFormat) -> Column:
            length = F.length(turn) - len(form.prefix) - len(form.suffix)
            return F.substring(turn, len(form.prefix) + 1, length)

        fallback_pattern = "(?s)" + _turn_pattern(template.other_role)
        role = _unescape(F.regexp_extract(turn, fallback_pattern, 1), template)
        content = F.regexp_extract(turn, fallback_pattern, 2)
        for name, form in reversed(template.roles.items()):
            role = F.when(turn.startswith(form.prefix), name).otherwise(role)
            content = F.when(
                turn.startswith(form.prefix), strip_markers(form)
            ).otherwise(content)
        return F.struct(role.alias("role"), _unescape(content, template).alias("text"))

    return F.transform(
        F.regexp_extract_all(text, F.lit(any_turn_pattern), 0), parse_turn
    )


def extract_trained_text(
    segments: Column | str, template: Template = INSTRUCT
) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return _unescape(F.array_join(loss_segments["text"], ""), template)


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each row to a ``part``: a range of ``part_size`` turn numbers in its conversation.

    With duplicate or null turn numbers, a range can hold any number of rows. Oversized ranges are
    sorted across tasks and split into slices of ``part_size`` rows.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN))
    first_turn = (turn - F.pmod(turn, F.lit(part_size))).alias("first_turn")
    assigned_df = turns.select(
        # A struct key makes joins null-safe on the id without requiring a separate partitioning.
        F.struct(
            "conv_id", first_turn, F.lit(0).cast("bigint").alias("slice_no")
        ).alias("part"),
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    skewed_keys_df = workspace.materialize(
        assigned_df.groupBy("part").count().filter(F.col("count") > part_size)
    )
    (n_skewed_rows,) = skewed_keys_df.agg(F.sum("count")).first()
    if not n_skewed_rows:
        return assigned_df

    join = joins.choose_join(skewed_keys_df)
    skewed_df, unskewed_df = (
        join(assigned_df, skewed_keys_df, ["part"], how)
        for how in ("left_semi", "left_anti")
    )
    # Exact duplicates are interchangeable, so any materialized id can spread them across tasks.
    skewed_df = workspace.materialize(
        skewed_df.withColumn("copy", F.monotonically_increasing_id())
    )
    sort_keys = ["turn", "role", "text", "copy"]
    numbered_df = ordering.add_row_numbers(
        skewed_df, sort_keys, "place", ["part"], at_most=n_skewed_rows
    )
    sliced_part = F.col("part").withField(
        "slice_no", F.expr(f"(place - 1) DIV {part_size}")
    )
    return unskewed_df.union(
        numbered_df.withColumn("part", sliced_part).select(assigned_df.columns)
    )


def _validate_turn_order(assigned_df: DataFrame, order: TurnOrder) -> DataFrame:
    """Validate the role sequence, returning each part's index and its conversation's ``problem``.

    A part's entry state is not known in advance, so the state machine is run from every state. The
    resulting entry-to-exit state maps are then composed in order.
    """
    entry_states = _to_map_column({state: F.lit(state) for state in order.states})
    exit_states = F.transform_values(
        entry_states, lambda _, state: _run_state_machine(F.col("roles"), state, order)
    )
    transitions_df = (
        assigned_df.groupBy("part")
        .agg(_collect_sorted("turn", "role")["role"].alias("roles"))
        .select("part", exit_states.alias("exits"))
        .groupBy("part.conv_id")
        .agg(F.collect_list(F.struct("part", "exits")).alias("walks"))
        .select(F.array_sort("walks", _compare_parts).alias("walks"))
    )
    final_state = F.aggregate(
        "walks",
        F.lit(order.start),
        lambda state, part: F.coalesce(part["exits"][state], state),
    )
    incomplete_error = F.when(
        final_state.isin(order.states), F.concat(F.lit("ends after "), final_state)
    )
    return transitions_df.select(
        F.when(
            ~final_state.isin(*order.accepting),
            F.coalesce(incomplete_error, final_state),
        ).alias("problem"),
        F.size("walks").alias("n_parts"),
        F.col("walks.part").alias("parts"),
    ).select("problem", "n_parts", F.posexplode("parts").alias("part_no", "part"))


def _run_state_machine(roles: Column, entry_state: Column, order: TurnOrder) -> Column:
    """Return the state after ``roles``, or an error message for the first invalid transition."""
    transition_table = _to_map_column(
        {
            state: _to_map_column(
                {role: F.lit(target) for role, target in outgoing.items()}
            )
            for state, outgoing in order.transitions.items()
        }
    )

    def step(state: Column, role: Column) -> Column:
        error_state = F.format_string("unexpected '%s' after %s", role, state)
        return F.coalesce(
            transition_table[state][role],
            F.when(state.isin(order.states), error_state),
            state,
        )

    return F.aggregate(roles, entry_state, step)


def _emit(turn: Column, template: Template, is_trainable: Column) -> Column:
    """Render a turn as prefix, text and suffix segments."""

    def to_struct(form: RoleFormat, prefix: Column) -> Column:
        fields = {name: F.lit(value) for name, value in asdict(form).items()} | {
            "prefix": prefix
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    role_formats = _to_map_column(
        {role: to_struct(f, F.lit(f.prefix)) for role, f in template.roles.items()}
    )
    fallback = template.other_role
    fallback_prefix = F.replace(
        F.lit(fallback.prefix), F.lit(_ROLE_SLOT), _escape(turn["role"], template)
    )
    form = F.coalesce(role_formats[turn["role"]], to_struct(fallback, fallback_prefix))
    return F.array(
        _segment(form["prefix"], F.lit(False)),
        _segment(_escape(turn["text"], template), form["loss"] & is_trainable),
        _segment(form["suffix"], form["suffix_loss"] & is_trainable),
    )


def _escape(text: Column, template: Template) -> Column:
    reserved_pattern = "|".join(
        map(re.escape, (template.escape, *template.control_strings))
    )
    return F.regexp_replace(
        text, f"(?s)(?={reserved_pattern}).", f"$0\\{template.escape}"
    )


def _unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, f"(?s){re.escape(template.escape)}(.)", "$1")


def _turn_pattern(form: RoleFormat) -> str:
    return "(.*?)".join(map(re.escape, (*form.prefix.split(_ROLE_SLOT), form.suffix)))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _compare_parts(one: Column, other: Column) -> Column:
    return (one["part"] > other["part"]).cast("int") - (
        one["part"] < other["part"]
    ).cast("int")


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _to_map_column(values: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(item for key, value in values.items() for item in (F.lit(key), value))
    )
