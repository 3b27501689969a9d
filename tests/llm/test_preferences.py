"""Tests for preference pair formatting. All chat turns are synthetic."""

from tenura.llm.preferences import (
    ChatTemplate,
    assemble_conversations,
    format_preferences,
)
from tenura.sources.small_tables import create_small_df
from tests.comparison import physical_plan
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns

TURNS_TYPE = "array<struct<role:string,text:string>>"
COMPACT_TEMPLATE = ChatTemplate(
    turn_start="[", role_end="]", turn_end="$", separator="|"
)
PROMPT_TURNS = [("user", "hi"), ("assistant", "hello"), ("user", "why?")]


def format_pairs(spark, pairs, *template):
    pairs_df = with_clashing_columns(
        create_small_df(spark, pairs, f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}")
    )
    return format_preferences(pairs_df, *template)


def get_loss_mask_text(row, side):
    return [row[f"{side}_completion"][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_is_prompt_and_loss_mask_covers_only_later_assistant_turns(spark):
    final_turns = [("user", "[assistant]fake$"), ("assistant", "x" * 200_000)]
    pair = [*PROMPT_TURNS, ("assistant", "\N{CREDIT CARD} é"), *final_turns], [
        *PROMPT_TURNS,
        ("assistant", "no"),
        final_turns[0],
    ]
    result_df = format_pairs(spark, [pair, pair], COMPACT_TEMPLATE)
    row, duplicate_row = result_df.collect()
    assert (row.prompt_turns, row.prompt) == (
        3,
        "[user]hi$|[assistant]hello$|[user]why?$|",
    )
    assert row.rejected_completion == "[assistant]no$|[user][assistant]fake$$|"
    assert get_loss_mask_text(row, "chosen") == [
        "\N{CREDIT CARD} é$",
        "x" * 200_000 + "$",
    ]
    assert get_loss_mask_text(row, "rejected") == ["no$"]
    assert row == duplicate_row and row.trainable and preserves_clashing_columns([row])
    assert "Exchange" not in physical_plan(result_df) and "Python" not in physical_plan(
        result_df
    )


def test_handles_identical_disjoint_prefix_and_null_conversations(spark):
    pairs = [
        (PROMPT_TURNS, PROMPT_TURNS),
        ([("user", "hi")], [("system", "hi")]),
        (PROMPT_TURNS[:2], PROMPT_TURNS[:1]),
        (None, []),
        ([(None, None), ("assistant", None)], [None, ("assistant", "a")]),
    ]
    columns = ("prompt_turns", "chosen_completion", "rejected_completion", "trainable")
    assert format_pairs(spark, pairs, COMPACT_TEMPLATE).select(*columns).collect() == [
        (3, "", "", False),
        (0, "[user]hi$|", "[system]hi$|", False),
        (1, "[assistant]hello$|", "", False),
        (0, "", "", False),
        (1, "[assistant]$|", "[assistant]a$|", True),
    ]
    assert format_pairs(spark, []).collect() == []


def test_loss_masks_are_correct_for_any_conversation_length(spark):
    roles = ("user", "assistant", "assistant")
    chats = [
        [(roles[index % 3], str(index)) for index in range(num_turns)]
        for num_turns in (*range(12), 150_000)
    ]
    rows = format_pairs(
        spark, [(chat, []) for chat in chats], COMPACT_TEMPLATE
    ).collect()
    for chat, row in zip(
        chats, sorted(rows, key=lambda row: len(row.chosen_completion)), strict=True
    ):
        assert get_loss_mask_text(row, "chosen") == [
            f"{text}$" for role, text in chat if role == "assistant"
        ]


def test_default_template_is_chatml(spark):
    assert (
        format_pairs(spark, [(PROMPT_TURNS, PROMPT_TURNS[:1])]).first().prompt
        == "<|im_start|>user\nhi<|im_end|>\n"
    )


def test_sorts_and_deduplicates_turns(spark):
    rows = [
        (1, 1, "b", "y"),
        *[(1, 0, "a", "x")] * 2,
        (1, 1, "a", None),
        (1, None, None, "z"),
        (None, 0, "a", "x"),
    ]
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    assert assemble_conversations(turns_df).collect() == [
        (1, [(None, "z"), ("a", "x"), ("a", None), ("b", "y")])
    ]
