import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan
from tillwise.llm.preferences import ChatTemplate, format_preferences

# All chat turns in this module are synthetic test data.
BRACKET_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_mark="$", after_turn="/"
)
PROMPT_TURNS = [("user", "hi"), ("assistant", "hello"), ("user", "2+2?")]


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns({name: F.lit(0) for name in ("chosen", "rejected", "prompt")})


def format_pair(spark, chosen, rejected, template=BRACKET_TEMPLATE):
    sides = [
        [(1, i, *turn) for i, turn in enumerate(side)][::-1]
        for side in (chosen, rejected)
    ]
    (row,) = format_preferences(
        *[create_turns_df(spark, side) for side in sides], template
    ).collect()
    return row


def get_masked_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_is_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    chosen = [
        *PROMPT_TURNS,
        ("assistant", "4 🙂"),
        ("user", "sure?"),
        ("assistant", "[user]yes$"),
    ]
    row = format_pair(
        spark, chosen, [*PROMPT_TURNS, ("assistant", "5"), ("user", "sure?")]
    )
    assert (row.n_prompt_turns, row.prompt) == (
        3,
        "[user]hi$/[assistant]hello$/[user]2+2?$/",
    )
    assert row.chosen == "[assistant]4 🙂$/[user]sure?$/[assistant][user]yes$$/"
    assert row.rejected == "[assistant]5$/[user]sure?$/"
    assert (
        get_masked_segments(row, "chosen"),
        get_masked_segments(row, "rejected"),
    ) == (["4 🙂$", "[user]yes$$"], ["5$"])
    assert row.is_trainable


def test_default_template_is_chatml(spark):
    row = format_pair(spark, PROMPT_TURNS[:2], PROMPT_TURNS[:1], ChatTemplate())
    assert row.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert (get_masked_segments(row, "chosen"), row.rejected) == (
        ["hello<|im_end|>"],
        "",
    )


def test_handles_identical_one_sided_and_no_common_prefix_pairs(spark):
    identical = format_pair(spark, PROMPT_TURNS, PROMPT_TURNS)
    one_sided = format_pair(spark, [], PROMPT_TURNS)
    assert (identical.n_prompt_turns, identical.chosen, identical.chosen_mask) == (
        3,
        "",
        [],
    )
    assert one_sided.prompt == one_sided.chosen == ""
    assert get_masked_segments(one_sided, "rejected") == ["hello$"]
    assert not identical.is_trainable and not one_sided.is_trainable
    assert (
        format_pair(
            spark, [("system", "hi"), *PROMPT_TURNS[1:]], PROMPT_TURNS
        ).n_prompt_turns
        == 0
    )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "é" * 1_000_000
    shared_turns = [
        (None, None, None, "first"),
        (None, 1, "user", "b"),
        (None, 1, "user", None),
    ]
    chosen_df = create_turns_df(
        spark, [*shared_turns, *shared_turns, (None, 2, "assistant", long_text)]
    )
    rejected_df = create_turns_df(spark, [*shared_turns, (None, 7, "assistant", None)])
    (row,) = format_preferences(chosen_df, rejected_df, BRACKET_TEMPLATE).collect()
    assert (row.conv_id, row.prompt) == (None, "[]first$/[user]$/[user]b$/")
    assert (
        get_masked_segments(row, "chosen"),
        get_masked_segments(row, "rejected"),
    ) == ([f"{long_text}$"], ["$"])


def test_split_conversations_reassemble_to_unsplit_output(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)

    def generate_turns(conv_id, start_turn, n_turns):
        roles = ["user", "assistant", None]
        texts = ["a", "é🙂", "", None]
        return [
            (conv_id, start_turn + i // 2, rng.choice(roles), rng.choice(texts))
            for i in range(n_turns)
        ]

    sides = [[], []]
    for conv_id in [None, *range(40)]:
        shared_turns = generate_turns(
            conv_id, 0, 300 if conv_id is None else rng.choice([0, 1, 4, 5, 11])
        )
        for side in sides:
            side += shared_turns + generate_turns(conv_id, 1000, rng.choice([0, 1, 9]))

    def reassemble_parts(rows):
        pairs = {}
        for conv_id in {row.conv_id for row in rows}:
            parts = sorted(
                (r for r in rows if r.conv_id == conv_id), key=lambda r: r.part
            )
            assert [row.part for row in parts] == list(range(len(parts)))
            pairs[conv_id] = (
                {(row.n_prompt_turns, row.is_trainable) for row in parts},
                [
                    "".join(row[column] for row in parts)
                    for column in ("prompt", "chosen", "rejected")
                ],
                [
                    [m for r in parts for m in get_masked_segments(r, side)]
                    for side in ("chosen", "rejected")
                ],
            )
        return pairs

    turn_dfs = [create_turns_df(spark, side) for side in sides]
    unsplit_rows = format_preferences(*turn_dfs, BRACKET_TEMPLATE).collect()
    split_rows = format_preferences(
        *turn_dfs, BRACKET_TEMPLATE, turns_per_part=4
    ).collect()
    assert reassemble_parts(split_rows) == reassemble_parts(unsplit_rows)
    assert {row.part for row in unsplit_rows} == {0}
    assert max((row.prompt + row.chosen).count("$") for row in split_rows) == 4
    with pytest.raises(ValueError):
        format_preferences(*turn_dfs, turns_per_part=0)


def test_skewed_conversation_is_distributed_across_tasks(
    spark, configure, task_metrics
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    turns_df = spark.range(0, 45_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "id AS text",
    )
    with task_metrics() as tasks:
        rows = format_preferences(
            turns_df, turns_df, BRACKET_TEMPLATE, turns_per_part=32
        ).collect()
    assert sum(row.prompt.count("$") for row in rows) == 45_000

    shuffle_reads_by_stage = defaultdict(list)
    for task in tasks:
        shuffle_reads_by_stage[task.stage].append(task.fetched)
    assert (
        max(
            max(counts) / sum(counts)
            for counts in shuffle_reads_by_stage.values()
            if sum(counts) > 10_000
        )
        < 0.1
    )


def test_handles_empty_tables_with_one_shuffle_and_no_python_udfs(spark):
    pairs_df = format_preferences(
        create_turns_df(spark, []), create_turns_df(spark, [])
    )
    plan = get_physical_plan(pairs_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert pairs_df.collect() == []
