"""Format conversations as training windows that fit a token budget.

Turns are assigned to spans by cumulative token count. A window is a span, preceded by the
conversation's initial system turn and as much recent history as fits. Repeated turns are masked from
the loss, so each assistant message is trained on exactly once. Only built-in Spark functions are used.
Turns are shuffled once, except in conversations too large for one task, which are split across tasks.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    flatten,
    greatest,
    lag,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from adweave.errors import SettingsError
from adweave.llm.columns import text_or_empty
from adweave.operators.broadcasts import broadcast_if_small
from adweave.operators.keys import join_on
from adweave.operators.running_totals import with_running_total
from adweave.operators.skew import find_hot_keys
from adweave.storage import materialize

SYSTEM, ASSISTANT = "system", "assistant"
MARKER_TOKENS = 2

_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ASST]", "</s>"),
}
_TURN_FIELDS = ("position", "start", "tokens", "role", "text")
_LOSS_SPANS_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: total tokens, tokens reserved for history, and the maximum number of history turns."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise SettingsError(
                "History cannot be negative, and must leave room in the window."
            )


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for a chat format: the window prefix, per-role markers, and fallback markers for other roles.

    Escaping doubles each backslash and inserts one after the first character of each control string.
    That character must not occur elsewhere in any control string, so concatenation cannot create one.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        controls = self._controls
        reserved = {"\\", *(control[:1] for control in controls)}
        is_escapable = all(
            len(c) > 1 and c[0] != "\\" and reserved.isdisjoint(c[1:]) for c in controls
        )
        if not is_escapable or any(
            a != b and a.startswith(b) for a in controls for b in controls
        ):
            raise SettingsError(
                f"These control strings cannot be told apart from text or each other: {controls}"
            )

    @property
    def _controls(self) -> list[str]:
        return [
            self.begin,
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        """Escape `text` so that it contains no control strings."""
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of its opening marker, escaped text and closing marker."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for name, (open_marker, close_marker) in self.markers.items():
            opening = when(role == name, open_marker).otherwise(opening)
            closing = when(role == name, close_marker).otherwise(closing)
        return array(opening, self.escape(text), closing)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into an array with the `role` and `text` of each turn."""
        fallback_pattern = ".*?".join(map(re.escape, self.other[:2]))
        open_pattern = "|".join(
            [
                *(re.escape(marker) for marker, _ in self.markers.values()),
                fallback_pattern,
            ]
        )
        close_pattern = "|".join(
            map(
                re.escape,
                [*(marker for _, marker in self.markers.values()), self.other[2]],
            )
        )
        pattern = lit(f"(?s)({open_pattern})(.*?)(?:{close_pattern})")

        def parse_turn(opening: Column, text: Column) -> Column:
            prefix_len, suffix_len = map(len, self.other[:2])
            role = self.unescape(
                substr(
                    opening,
                    lit(prefix_len + 1),
                    length(opening) - prefix_len - suffix_len,
                )
            )
            for name, (open_marker, _) in self.markers.items():
                role = when(opening == open_marker, name).otherwise(role)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return zip_with(
            *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )


def estimated_tokens(text: Column) -> Column:
    """Estimate tokens without a tokenizer: one per 1-4 letters, 1-3 digits, or other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


def chat_windows(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    `count_tokens` may also return an existing column of exact token counts.

    Each window has `conv_id`; `first_turn`, the number of turns before its span; the formatted `text`;
    `loss_spans`, the code point ranges of new assistant text; `n_repeated`, the number of leading
    turns repeated from an earlier window; `n_tokens`; and `over_budget`.

    Text is never truncated. An oversized turn produces an over-budget window, as can a system turn
    that uses more than three quarters of the budget. Null text and roles are treated as empty, null
    turn numbers sort last, and null ids form one conversation. Rows with duplicate turn numbers are
    all kept, ordered by role and text. Other columns are ignored, and empty input yields no windows.
    """
    windows = _build_spans_with_context(conversations, budget, count_tokens).withColumn(
        "repeated", _context_turns(budget)
    )
    turns = concat("repeated", "turns")
    n_repeated = size("repeated")
    rendered = windows.select(
        "conv_id",
        "first_turn",
        transform(
            turns, lambda turn: template.render(turn["role"], turn["text"])
        ).alias("parts"),
        transform(
            turns, lambda turn, i: (turn["role"] == ASSISTANT) & (i >= n_repeated)
        ).alias("is_target"),
        n_repeated.alias("n_repeated"),
        aggregate(
            "repeated", "span_tokens", lambda acc, turn: acc + turn["tokens"]
        ).alias("n_tokens"),
    )
    return rendered.select(
        "conv_id",
        "first_turn",
        concat_ws("", lit(template.begin), flatten("parts")).alias("text"),
        _compute_loss_spans(len(template.begin)).alias("loss_spans"),
        "n_repeated",
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window, adding its non-repeated `turns` and the unescaped `loss_text` within its loss spans."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substr("text", span["start"] + 1, span["stop"] - span["start"])
        )

    turns = F.filter(template.parse(col("text")), lambda _, i: i >= col("n_repeated"))
    return windows.withColumns(
        {
            "turns": turns,
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def _build_spans_with_context(
    conversations: DataFrame,
    budget: TokenBudget,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Group turns into spans, each with its conversation's `opening` turn and the `tail` of the previous span."""
    text = text_or_empty()
    turns = conversations.select(
        "conv_id",
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text.alias("text"),
        (greatest(count_tokens(text).cast("long"), lit(0)) + MARKER_TOKENS).alias(
            "tokens"
        ),
    )
    is_hot = find_hot_keys(turns, ["conv_id"])
    if is_hot is None:
        return _build_small_conversation_spans(turns, budget)
    return _build_small_conversation_spans(turns.filter(~is_hot), budget).unionByName(
        _build_large_conversation_spans(turns.filter(is_hot), budget)
    )


def _build_small_conversation_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Build spans for conversations that fit in one task. All steps share a single shuffle."""
    conversation_window = Window.partitionBy("conv_id")
    cumulative_window = conversation_window.orderBy(_turn_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position_columns = {
        "position": count("*").over(cumulative_window) - 1,
        "start": F.sum("tokens").over(cumulative_window) - col("tokens"),
        "system_tokens": first(_tokens_if_system()).over(cumulative_window),
    }
    span_window = conversation_window.orderBy("first_turn")
    context_columns = {
        "opening": first(col("turns")[0]).over(span_window),
        "tail": lag(_history_candidates(budget)).over(span_window),
    }
    return _group_turns_into_spans(
        turns.withColumns(position_columns), budget
    ).withColumns(context_columns)


def _build_large_conversation_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Build spans for the few conversations that are too large for one task.

    Running totals are computed in slices, and a self-join links each span to the previous one.
    """
    order = [*_turn_order(), col("origin")]
    running_totals = with_running_total(
        turns.withColumn("origin", spark_partition_id()), ["conv_id"], order, "tokens"
    )
    position_columns = {
        "position": col("position") - 1,
        "start": col("running_total") - col("tokens"),
    }
    numbered_turns = materialize(running_totals.withColumns(position_columns))
    first_turns = numbered_turns.filter(col("position") == 0)
    system_tokens = broadcast_if_small(
        first_turns.select("conv_id", _tokens_if_system().alias("system_tokens"))
    )
    spans = materialize(
        _group_turns_into_spans(
            join_on(numbered_turns, system_tokens, ["conv_id"]), budget
        )
    )

    tails = spans.select(
        "conv_id",
        _history_candidates(budget).alias("tail"),
        _next_turn_position().alias("first_turn"),
    )
    opening_turns = broadcast_if_small(
        first_turns.select("conv_id", struct(*_TURN_FIELDS).alias("opening"))
    )
    return join_on(
        join_on(spans, tails, ["conv_id", "first_turn"], "left"),
        opening_turns,
        ["conv_id"],
    )


def _group_turns_into_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group turns into spans by bucketing their end token offsets.

    The first bucket covers the full budget, and later ones reserve space for the system turn and history.
    A turn that starts too far before its bucket to fit gets its own span.
    """
    available_tokens = budget.tokens - col("system_tokens")
    stride = greatest(
        available_tokens - budget.history_tokens, lit(max(budget.tokens // 4, 1))
    )
    bucket = greatest(
        ceil((col("start") + col("tokens") - budget.tokens) / stride), lit(0)
    )
    fits_budget = (bucket == 0) | (
        budget.tokens + bucket * stride - col("start")
        <= greatest(available_tokens, stride)
    )
    spans = turns.groupBy(
        "conv_id", "system_tokens", (2 * bucket + fits_budget.cast("int")).alias("span")
    ).agg(
        F.min("position").alias("first_turn"),
        F.sum("tokens").alias("span_tokens"),
        sort_array(collect_list(struct(*_TURN_FIELDS))).alias("turns"),
    )
    return spans.drop("span")


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text"), asc("tokens")]


def _tokens_if_system() -> Column:
    return when(col("role") == SYSTEM, col("tokens")).otherwise(0)


def _next_turn_position() -> Column:
    return col("first_turn") + size("turns")


def _history_candidates(budget: TokenBudget) -> Column:
    """Return the turns the next span may use as history, excluding the initial system turn, which always repeats."""
    min_position = greatest(
        _next_turn_position() - budget.history_turns,
        (col("system_tokens") > 0).cast("long"),
    )
    return F.filter("turns", lambda turn: turn["position"] >= min_position)


def _context_turns(budget: TokenBudget) -> Column:
    """Return the turns to prepend to a span: the system turn and as much of the previous span's tail as fits."""
    min_start = col("turns")[0]["start"] - (
        budget.tokens - col("system_tokens") - col("span_tokens")
    )
    system = F.filter(array("opening"), lambda turn: turn["role"] == SYSTEM)
    history = F.filter("tail", lambda turn: turn["start"] >= min_start)
    return when(col("first_turn") > 0, concat(system, history)).otherwise(array())


def _compute_loss_spans(start_offset: int) -> Column:
    """Compute the code point range of each `is_target` turn's text from the rendered `parts`."""

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        opening_len, text_len, closing_len = (
            length(turn["parts"][i]) for i in range(3)
        )
        text_start = acc["at"] + opening_len
        extended_spans = array_append(
            acc["spans"],
            struct(text_start.alias("start"), (text_start + text_len).alias("stop")),
        )
        spans = when(turn["is_target"] & (text_len > 0), extended_spans).otherwise(
            acc["spans"]
        )
        return struct(
            (text_start + text_len + closing_len).alias("at"), spans.alias("spans")
        )

    initial = struct(
        lit(start_offset).alias("at"), array().cast(_LOSS_SPANS_TYPE).alias("spans")
    )
    return aggregate(arrays_zip("parts", "is_target"), initial, accumulate_turn)[
        "spans"
    ]
