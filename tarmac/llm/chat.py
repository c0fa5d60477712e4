"""Format conversations as training text, with a loss mask over the assistant turns."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tarmac.llm.batches import batched_udf
from tarmac.llm.corpus import expand_struct
from tarmac.llm.reply_trees import to_reply_chains, select_best_paths, join_path_turns


def _default_role_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that delimit a conversation and its turns.

    A control token in message text is escaped with a backslash after its first character, as in
    `<\\/s>`, and an already escaped token gets one more. This prevents turn injection, leaves
    ordinary text unchanged, and is always reversible.

    Attributes:
        markers: The opening and closing tokens of a turn, by role.
        other_role: For any other role, the tokens before its name, after it, and after its text.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_markers
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self._controls()
        reserved_chars = {token[:1] for token in tokens} | {"\\"}
        for token in tokens:
            is_prefix = sum(other.startswith(token) for other in tokens) > 1
            if (
                len(token) < 2
                or "\\" in token
                or reserved_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{token!r} could be confused with what stands next to it"
                )
        prefixes = [
            self.other_role[0],
            *(prefix for prefix, _ in self.markers.values()),
        ]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("two roles open their turns alike")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._gap_pattern(), r"$0\\")

    def wrapping(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix that wrap a turn's text for the given role."""
        before_name, after_name, suffix = map(lit, self.other_role)
        prefix = concat(before_name, self.escape(role), after_name)
        for name, (open_token, close_token) in self.markers.items():
            prefix = when(role == name, open_token).otherwise(prefix)
            suffix = when(role == name, close_token).otherwise(suffix)
        return prefix, suffix

    def read(self, conversations: list[str | None], masks: list) -> Iterator[tuple]:
        """Parse each conversation into (role, text) turns and its loss span text, all unescaped."""
        unescape = re.compile(rf"({self._gap_pattern()})\\").sub
        token_re = re.compile(f"({'|'.join(map(re.escape, self._controls()))})")
        roles = {prefix: role for role, (prefix, _) in self.markers.items()}
        for formatted, spans in zip(conversations, masks):
            formatted = formatted or ""
            parts, turns = (
                iter(token_re.split(formatted.removeprefix(self.begin))[1:]),
                [],
            )
            pairs = (
                (token, unescape(r"\1", text)) for token, text in zip(parts, parts)
            )
            for prefix, text in pairs:
                turns.append(
                    (roles[prefix], text) if prefix in roles else (text, next(pairs)[1])
                )
                next(pairs)
            loss_texts = (
                formatted[span["start"] : span["end"]] for span in spans or ()
            )
            yield turns, "".join(unescape(r"\1", text) for text in loss_texts)

    def _controls(self) -> list[str]:
        role_tokens = (token for pair in self.markers.values() for token in pair)
        return sorted({self.begin, *role_tokens, *self.other_role})

    def _gap_pattern(self) -> str:
        """Return a Java/Python regex for the first character of a control token, escaped or not."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls()
        )


def format_logs(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format linear chat logs (`conv_id`, `turn`, `role`, `text`) with `format_reply_trees`.

    Every row becomes a turn, including duplicates. Ties are broken by role and then text, and rows
    with a null `turn` sort last.
    """
    return format_reply_trees(to_reply_chains(turns), 1, template, keep_repeats=True)


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    keep_repeats: bool = False,
) -> DataFrame:
    """Format each path from `select_best_paths` as training text.

    Returns `conv_id`, `path_rank`, `path_score`, `formatted` and `loss_spans`. The spans are code
    point ranges in `formatted`, one per turn of the trained role, excluding its markers. A null
    role or text is treated as empty. A path is a single value, so like a document it must fit in a
    task's memory; a whole tree need not.

    Args:
        messages: The input to `select_best_paths`, with `role` and `text` columns.
        keep_repeats: Whether to keep every row with a duplicate id as a turn, or only the best.
    """
    path_cols = ["bundle", "conv_id", "path_rank", "path_score"]
    sort_cols = ["turn", "part"]
    role, text = col("role"), col("text")
    prefix, suffix = template.wrapping(role)
    turns = join_path_turns(
        messages, select_best_paths(messages, paths_per_tree), keep_repeats
    ).select(
        *path_cols,
        *sort_cols,
        concat(prefix, template.escape(text), suffix).alias("piece"),
        length(prefix).alias("lead"),
        length(suffix).alias("tail"),
        (role == template.trained_role).alias("trained"),
    )

    cumulative_window = (
        Window.partitionBy(*path_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = col("end")
    span = struct(
        (end - length("piece") + col("lead")).alias("start"),
        (end - col("tail")).alias("end"),
    )
    formatted_turns = sort_array(collect_list(struct(*sort_cols, "piece")))["piece"]
    return (
        turns.withColumn(
            "end", len(template.begin) + F.sum(length("piece")).over(cumulative_window)
        )
        .groupBy(*path_cols)
        .agg(
            concat(lit(template.begin), array_join(formatted_turns, "")).alias(
                "formatted"
            ),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )
        .drop("bundle")
    )


def parse_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations, adding the `turns` and `loss_text` a trainer would see."""
    parse_udf = batched_udf(
        template.read,
        "turns array<struct<role: string, text: string>>, loss_text string",
    )
    return expand_struct(formatted_df, parse_udf("formatted", "loss_spans"))


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and SHA-256 digests of `parse_formatted` output for source reconciliation."""
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parse_formatted(formatted_df, template).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
