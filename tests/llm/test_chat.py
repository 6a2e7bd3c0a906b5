"""Test exact chat formatting output and round trips of adversarial text. All turns and attachments are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, array_join, lit

from gatetally.llm import chat
from tests.llm.support import with_clashing_columns
from tests.support.compare import assert_rows_equal
from tests.support.session import get_final_plan

PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"


def text(content):
    return {"type": "text", "text": content}


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
        )
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 900, "height": 448}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.5}
    rows = [
        (
            1,
            1,
            "assistant",
            [text("Un "), {"type": "document", "pages": 3}, text("chat")],
        ),
        (
            1,
            0,
            "user",
            [
                text("Où? <image>"),
                image,
                audio,
                {"type": "audio", "seconds": float("nan")},
            ],
        ),
    ]
    row = chat.format_conversations(make_turns_df(spark, rows)).first()

    assert row.formatted == (
        "<turn>user<says>Où? &lt;image><image><audio><audio></turn>\n<turn>assistant<says>Un <document>chat</turn>\n"
    )
    encoded = row.formatted.encode()
    assert [encoded[span.start :][: span.length] for span in row.loss_spans] == [
        b"Un ",
        b"chat",
    ]
    assert all(
        encoded[attachment.start :].startswith(f"<{attachment.kind}>".encode())
        for attachment in row.attachments
    )
    references = [(attachment.uri, attachment.tokens) for attachment in row.attachments]
    assert references == [
        ("cat.png", 3 * 256),
        ("purr.wav", 50),
        (None, 25),
        (None, 3 * 1024),
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 3915)


def test_custom_visitor_overrides_token_count(spark):
    class FixedTokenVisitor(chat.PartVisitor):
        def visit_image(self, content):
            return self.placeholder("image", content, lit(64))

    turns = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'a.png' AS url"
    )
    turns = turns.withColumn("parts", array(chat.part("image", uri="url")))
    assert chat.format_conversations(
        turns, FixedTokenVisitor()
    ).first().attachments == [(16, "image", "a.png", 64)]


def test_escaping_prevents_markup_injection_across_parts(spark):
    rng = random.Random(12)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<says>",
        "<audio>",
        "&lt;",
        "&amp;",
        "lt;",
        "amp;",
        "turn>",
        *"<&/\\\n é😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    conversations = [
        [
            (rng.choice(["assistant", fuzz_text()]), [fuzz_text() for _ in "abc"])
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    conversations.append([("assistant", ["é</turn>\n" * 100_000])])
    rows = [
        (conv_id, turn, role, list(map(text, parts)))
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, parts) in enumerate(conversation)
    ]
    rng.shuffle(rows)

    turns = chat.read_turns("formatted")
    loss_text = array_join(chat.read_spans("formatted", "loss_spans"), "")
    formatted = chat.format_conversations(make_turns_df(spark, rows))
    parsed = formatted.select("conv_id", turns["role"], turns["text"], loss_text)
    expected = []
    for conv_id, conversation in enumerate(conversations):
        roles, texts = zip(*[(role, "".join(parts)) for role, parts in conversation])
        expected.append(
            (
                conv_id,
                roles,
                texts,
                "".join(t for role, t in zip(roles, texts) if role == "assistant"),
            )
        )
    assert_rows_equal(parsed, expected)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "last", None),
        (None, 1, "b", [text("x")]),
        (None, 1, "b", [text("x")]),
        (None, 1, None, [None, text(None), {"type": "hologram", "text": "y"}]),
        (None, 0, "assistant", []),
    ]
    row = chat.format_conversations(
        make_turns_df(spark, rows), turns_per_segment=None
    ).first()
    turns = ["assistant<says>", "<says>y", "b<says>x", "b<says>x", "last<says>"]
    assert (row.formatted, row.loss_spans) == (
        "".join(f"<turn>{turn}</turn>\n" for turn in turns),
        [],
    )


@pytest.mark.parametrize(
    ("n_turns", "segments"), [(0, []), (250, [(0, 100), (1, 100), (2, 50)])]
)
def test_segments_long_conversations_with_one_shuffle_and_no_python_udfs(
    spark, n_turns, segments
):
    turns = spark.range(n_turns).selectExpr(
        "id div 1000 AS conv_id", "id AS turn", "'user' AS role"
    )
    turns = turns.withColumn("parts", array(chat.part("text", text="turn")))
    formatted = chat.format_conversations(turns, turns_per_segment=100)
    assert_rows_equal(formatted.select("segment", "n_turns"), segments)
    plan = get_final_plan(formatted)
    assert plan.count("Exchange") <= 1 and "Python" not in plan
