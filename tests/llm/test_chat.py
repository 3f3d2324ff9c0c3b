"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import collect_multiset
from tierworks.llm.chat import (
    CONTROL_STRINGS,
    escape,
    expand_examples,
    parse_turns,
    unescape,
)

LOSS_SPAN_EXPR = "substring(text, int(loss_start + 1), int(loss_end - loss_start))"


def create_turns_df(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def test_emits_one_example_per_assistant_turn_with_full_context(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "</s>"),
    ]
    examples = expand_examples(
        create_turns_df(
            spark, [(1, i, *turn) for i, turn in enumerate([*turns, ("user", "?")])]
        )
    )
    prefix = "<<SYS>>Be brief.<</SYS>>[INST]Hi 😀[/INST]<s>Hello</s>"
    assert collect_multiset(examples, "n_turns", "text", F.expr(LOSS_SPAN_EXPR)) == {
        (3, prefix, "Hello</s>"): 1,
        (5, f"{prefix}[INST]Bye[/INST]<s>&lt;/s></s>", "&lt;/s></s>"): 1,
    }


def test_adversarial_conversations_round_trip(spark):
    rng = random.Random(4)
    parts = [
        *CONTROL_STRINGS,
        "&",
        "amp;",
        "&lt;",
        "&lsqb;",
        "<",
        "[",
        "/s>",
        "SYS>>",
        "\n",
        "é",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(5)))

    lengths = [rng.randint(1, 6) for _ in range(200)] + [120]
    conversations = [
        [
            (
                rng.choice(
                    ["system", "user", "assistant", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(n)
        ]
        for n in lengths
    ]
    turns_df = create_turns_df(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(conversations)
            for i, turn in enumerate(turns)
        ],
    )
    assert not any(
        control in text
        for text in collect_multiset(turns_df, escape(F.col("text")))
        for control in CONTROL_STRINGS
    )

    examples = expand_examples(turns_df, keep_unanswered=True, train_end_marker=False)
    parsed_rows = examples.select(
        "conv_id",
        parse_turns(F.col("text")),
        unescape(F.expr(LOSS_SPAN_EXPR)),
        "complete",
    ).collect()
    assert sorted(
        (conv_id, list(map(tuple, turns)), *rest)
        for conv_id, turns, *rest in parsed_rows
    ) == [
        (
            conv_id,
            turns[:num_turns],
            text if role == "assistant" else "",
            num_turns == len(turns),
        )
        for conv_id, turns in enumerate(conversations)
        for num_turns, (role, text) in enumerate(turns, start=1)
        if role == "assistant" or num_turns == len(turns)
    ]


def test_edge_case_rows(spark):
    long_text = "long " * 300_000
    rows = [
        (1, None, "assistant", None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (1, -1, None, "x"),
        (None, 0, "assistant", "lost"),
        (2, 0, "user", "alone"),
    ]
    rows += [(3, 0, "assistant", long_text)]
    assert collect_multiset(
        expand_examples(create_turns_df(spark, rows)), "conv_id", "text"
    ) == {
        (1, "[ROLE][SAYS]x[/ROLE][INST]a[/INST][INST]a[/INST][INST]b[/INST]<s></s>"): 1,
        (3, f"<s>{long_text}</s>"): 1,
    }


def test_empty_input(spark):
    assert expand_examples(create_turns_df(spark, [])).count() == 0
