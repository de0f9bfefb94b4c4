"""Tests for chat layout normalization and chat template round trips. All conversations are synthetic."""

import hashlib
import json
import random

from pyspark.sql.functions import col, lit

from cartlake.llm.chat_layouts import Field, canonical_turns
from cartlake.llm.chat_template import (
    audit_chats,
    format_chats,
    parse_turns,
    extract_loss_texts,
)
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows

CHATS_SCHEMA = (
    "conv_id bigint, part_no int, turns array<struct<role: string, text: string>>"
)
SAMPLE_TURNS = [("user", "hi"), ("assistant", "hello")]


def collect_canonical_turns(spark, records, **kwargs):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = create_small_dataframe(
        spark, list(enumerate(texts)), "shape int, record string"
    ).withColumn("turns", lit(0))
    return canonical_turns(df, **kwargs).orderBy("shape").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "hel"},
        {"type": "image"},
        {"type": "text", "text": "lo"},
    ]
    records = {
        "messages": {
            "messages": [
                {"role": role, "content": text} for role, text in SAMPLE_TURNS
            ],
            "meta": {"id": 1},
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": "hi"},
                {"role": "assistant", "content": parts},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "hello"},
            ]
        },
        "instruction": {"instruction": "hi", "input": "", "output": "hello"},
        "prompt_completion": {"prompt": "hi", "completion": "hello", "system": None},
        "prompt_response": {"prompt": "hi", "response": "hello", "history": []},
        "question_answer": {"question": "hi", "answer": "hello"},
    }
    rows = collect_canonical_turns(spark, records.values())
    assert [(row.layout, row.turns) for row in rows] == [
        (name, SAMPLE_TURNS) for name in records
    ]


def test_handles_optional_fields_nulls_and_custom_layouts(spark):
    record = {
        "system": "s",
        "history": [["hi", "hello"]],
        "instruction": "add",
        "input": "1 2",
        "output": None,
    }
    (row,) = collect_canonical_turns(spark, [record])
    assert row.turns == [
        ("system", "s"),
        *SAMPLE_TURNS,
        ("user", "add\n\n1 2"),
        ("assistant", ""),
    ]
    layouts = {"ticket": [Field("user", "ticket.body"), Field("assistant", "reply")]}
    nested = {"ticket": {"body": "hi"}, "reply": "hello"}
    dotted = {"ticket.body": "hi", "reply": "hello"}
    assert [
        row.turns
        for row in collect_canonical_turns(spark, [nested, dotted], layouts=layouts)
    ] == [SAMPLE_TURNS, None]


def test_fingerprint_depends_only_on_json_paths_and_unmatched_rows_are_preserved(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}, "c": 2},
    ]
    rows = collect_canonical_turns(
        spark,
        [
            *records,
            None,
            "",
            '{"prompt": ',
            "[1]",
            '{"prompt": 1, "prompt": 2, "response": 3}',
        ],
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [(row.layout, row.turns) for row in rows] == [(None, None)] * 8
    assert collect_canonical_turns(spark, []) == []


def test_adversarial_text_round_trips_and_loss_spans_cover_only_assistant_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "assistant",
        "😀",
        "$1",
        "%41",
        " ",
        "+",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    chats.append([("assistant", "<|" * 400_000)])
    formatted_df = format_chats(
        create_small_dataframe(
            spark, [(n, 0, turns) for n, turns in enumerate(chats)], CHATS_SCHEMA
        )
    )
    text_col = col("formatted")
    parsed_df = formatted_df.orderBy("conv_id").select(
        parse_turns(text_col), extract_loss_texts(text_col, col("loss_spans")), text_col
    )
    for turns, (parsed_turns, loss_texts, formatted_text) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert parsed_turns == turns and loss_texts == [
            text for role, text in turns if role == "assistant"
        ]
        assert formatted_text.count("<|") == 2 * len(turns)


def test_audit_hashes_parts_in_order_per_conversation(spark):
    parts = [
        (1, 1, SAMPLE_TURNS[1:]),
        (1, 0, SAMPLE_TURNS[:1]),
        (None, 0, [(None, None)]),
        (2, 0, None),
    ]
    formatted_df = format_chats(
        create_small_dataframe(spark, parts, CHATS_SCHEMA).withColumn("pieces", lit(0))
    )
    assert (
        formatted_df.filter("part_no = 1").first().formatted
        == "<|im_start|>assistant\nhello<|im_end|>\n"
    )

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (1, 2, hash_text("user\nhi\nassistant\nhello\n"), 5, hash_text("hello"), 68),
        (None, 1, hash_text("\n\n"), 0, hash_text(""), 24),
        (2, 0, hash_text(""), 0, hash_text(""), 0),
    ]
    assert_rows(audit_chats(formatted_df), expected)
    assert_rows(audit_chats(formatted_df.limit(0)), [])
