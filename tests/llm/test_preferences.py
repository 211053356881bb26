from tests.llm.support import (
    collect_by_id,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from tidemark.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", after_turn=" "
)


# All conversations in this file are synthetic test data.
def make_conversation(conv_id: int, *texts: str) -> list[tuple]:
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def format_pairs(spark, chosen: list[tuple], rejected: list[tuple], **options):
    input_dfs = (
        with_conflicting_columns(table(spark, rows[::-1], TURNS_SCHEMA))
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, COMPACT_TEMPLATE, **options)


def get_loss_mask_texts(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_replies(spark):
    chosen = make_conversation(1, "hi", "hello", "sum?", "4 🙂", "thanks", "bye]")
    rejected = make_conversation(1, "hi", "hello", "sum?", "5", "thanks")
    result = format_pairs(spark, chosen, rejected)
    [row] = result.collect()
    assert (row.prompt_turns, row.prompt) == (
        3,
        "[user:hi] [assistant:hello] [user:sum?] ",
    )
    assert row.chosen == "[assistant:4 🙂] [user:thanks] [assistant:bye]] "
    assert row.rejected == "[assistant:5] [user:thanks] "
    assert get_loss_mask_texts(row, "chosen") == ["4 🙂]", "bye]]"]
    assert get_loss_mask_texts(row, "rejected") == ["5]"]
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_handles_identical_disjoint_truncated_and_missing_conversations(spark):
    chosen = [
        *make_conversation(1, "a", "b"),
        *make_conversation(2, "a"),
        *make_conversation(3, "a", "b"),
        *make_conversation(4, "a"),
    ]
    rejected = [
        *make_conversation(1, "a", "b"),
        (2, 0, "system", "a"),
        *make_conversation(3, "a"),
    ]
    rows = collect_by_id(format_pairs(spark, chosen, rejected), "conv_id")
    assert {
        id_: (row.prompt, row.chosen, row.rejected) for id_, row in rows.items()
    } == {
        1: ("[user:a] [assistant:b] ", "", ""),
        2: ("", "[user:a] ", "[system:a] "),
        3: ("[user:a] ", "[assistant:b] ", ""),
        4: ("", "[user:a] ", ""),
    }


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    shared_turns = [(1, None, None, "x"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, 1, "assistant", None),
        (None, 0, "user", "?"),
    ]
    [row] = format_pairs(
        spark, chosen, [*shared_turns, (1, 7, "assistant", "é" * 10**6)]
    ).collect()
    assert row.prompt == "[:x] [user:a] [user:b] "
    assert get_loss_mask_texts(row, "chosen") == ["]"]
    assert get_loss_mask_texts(row, "rejected") == ["é" * 10**6 + "]"]


def test_concatenated_parts_match_unsplit_pair(spark):
    texts = [f"t{n}" for n in range(23)]
    conversations = make_conversation(1, *texts), make_conversation(
        1, *texts[:9], "other", *texts[10:20]
    )
    [unsplit] = format_pairs(spark, *conversations).collect()
    parts = (
        format_pairs(spark, *conversations, turns_per_part=4).orderBy("part").collect()
    )
    assert len(parts) == 6
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    assert [
        s for part in parts for s in get_loss_mask_texts(part, "chosen")
    ] == get_loss_mask_texts(unsplit, "chosen")


def test_empty_input_returns_no_pairs(spark):
    assert format_pairs(spark, [], []).collect() == []
