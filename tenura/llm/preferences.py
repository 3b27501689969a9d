"""Format conversation pairs for preference training. No Python runs on the executors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tenura.llm.arrays import between, let, span, exclusive_prefix_sums
from tenura.llm.documents import unique_column_name


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `role_end`, text, `turn_end`, `separator`. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.turn_end))

    def written(self, turn: Column) -> Column:
        return concat(self.header(turn), self.body(turn), lit(self.separator))

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self.written), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the character spans of the trained role's text in `render(turns)`, including end-of-turn markers."""

        def get_loss_span(turn: Column, offset: Column) -> Column:
            start = offset + length(self.header(turn))
            return when(
                turn["role"] == self.trained_role,
                span(start, start + length(self.body(turn))),
            )

        offsets = exclusive_prefix_sums(
            transform(turns, lambda turn: length(self.written(turn)))
        )
        return array_compact(zip_with(turns, offsets, get_loss_span))


def assemble_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Group rows of `key`, `turn`, `role` and `text` into one row per conversation with ordered `messages`.

    Duplicate rows are removed. Rows with the same turn number are ordered by role and text, with nulls first.
    Rows with a null key are dropped.
    """
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text")))
    messages = transform(sorted_turns, lambda row: row.dropFields("turn"))
    return (
        turns.filter(col(key).isNotNull()).groupBy(key).agg(messages.alias("messages"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions, without a shuffle.

    `chosen` and `rejected` are arrays of structs with `role` and `text`. Returns every row with these columns added
    or replaced:

    - `prompt_turns`, `prompt`: the length and rendered text of the longest common prefix of turns, by role and text;
    - `chosen_completion`, `rejected_completion`: the remaining turns, so prompt + completion is the full conversation;
    - `chosen_mask`, `rejected_mask`: each completion's loss mask, as zero-based, end-exclusive character spans.
      These are computed from the turns, so template markers inside a text cannot shift them;
    - `trainable`: whether both masks are non-empty. False for identical conversations, which have no completions.

    Null conversations and null texts are treated as empty, and null roles default to `template.missing_role`.
    """
    sides = {
        side: _normalize_turns(col(side), template) for side in ("chosen", "rejected")
    }
    turns_equal = zip_with(
        *sides.values(), lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_col = unique_column_name(pairs, "shared")
    prefix_length = col(prefix_col)

    def drop_prompt(turns: Column) -> Column:
        return let(
            turns, lambda all_turns: between(all_turns, prefix_length, size(all_turns))
        )

    return (
        pairs.withColumn(
            prefix_col,
            (array_position(array_append(turns_equal, False), False) - 1).cast("int"),
        )
        .withColumns(
            {
                "prompt_turns": prefix_length,
                "prompt": template.render(F.slice(sides["chosen"], 1, prefix_length)),
                **{
                    f"{side}_completion": template.render(drop_prompt(turns))
                    for side, turns in sides.items()
                },
                **{
                    f"{side}_mask": template.loss_mask(drop_prompt(turns))
                    for side, turns in sides.items()
                },
            }
        )
        .withColumn(
            "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
        )
        .drop(prefix_col)
    )


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(
        transform(turns, fill_nulls),
        array().cast("array<struct<role:string,text:string>>"),
    )
