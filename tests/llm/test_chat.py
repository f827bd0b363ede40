"""Tests for prefix-target expansion and its lossless round trip. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_by_id,
    random_text,
    uses_python_workers,
    load_sample_rows,
)
from tests.support import collect_sorted
from traitmill.llm.chat import build_prefix_examples
from traitmill.llm.queries import chat_round_trip
from traitmill.sources.small_tables import literal_frame

ADVERSARIAL_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant:\n",
    "</turn>",
    "</turn>\n",
    r"\b",
    r"\h",
    "e",
    "n",
    ":",
    "\n",
    "😀",
    " ",
]


def make_turns(spark, rows):
    turns = literal_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumns(dict.fromkeys(["n_turns", "end", "targets"], lit("clash")))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "A###"),
        ("assistant", None),
        ("user", "Bye"),
    ]
    examples = build_prefix_examples(
        make_turns(
            spark, [(1, n, *turn) for n, turn in reversed(list(enumerate(messages)))]
        )
    )
    first_prefix = (
        "### system:\nBe brief</turn>\n### user:\nHi</turn>\n### assistant:\n"
    )
    second_prefix = first_prefix + "A\\h</turn>\n### assistant:\n"
    assert collect_sorted(examples) == [
        (
            1,
            3,
            first_prefix + "A\\h</turn>\n",
            len(first_prefix),
            len(first_prefix) + 3,
            False,
        ),
        (
            1,
            4,
            second_prefix + "</turn>\n",
            len(second_prefix),
            len(second_prefix),
            False,
        ),
    ]


def test_round_trip_preserves_adversarial_long_and_edge_case_conversations(spark):
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))

    def choose_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, make_adversarial_text()]
        )

    rows = [
        (
            -rng.randrange(1, 60),
            rng.choice([None, *range(9)]),
            choose_role(),
            make_adversarial_text() or None,
        )
        for _ in range(500)
    ]
    rows += [
        (-100, n, ["user", "assistant"][n % 2], random_text(n, 5)) for n in range(201)
    ]
    rows += [
        (-101, 0, "assistant", random_text(1, 50_000)),
        (-102, 0, "user", "unanswered"),
        *rows[:20],
    ]
    rows += [tuple(row.values()) for row in load_sample_rows("conversations")]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    report = chat_round_trip(make_turns(spark, [*rows, (None, 0, "assistant", "lost")]))
    assert not uses_python_workers(report)
    actual = collect_by_id(report, "conv_id")
    assert set(actual) == set(conversations)
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        replies = [text for role, text in messages if role == "assistant"]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        target_text = "".join(replies)
        assert actual[conv_id][1:5] == (
            len(messages),
            sha256(transcript),
            len(target_text),
            sha256(target_text),
        )
        assert actual[conv_id].n_examples == len(replies) + (
            messages[-1][0] != "assistant"
        )


def test_empty_input_produces_no_examples(spark):
    assert chat_round_trip(make_turns(spark, [])).count() == 0
