"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from molinete.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_chats,
    extract_loss_text,
    parse_turns,
    text_to_parts,
)
from molinete.llm.queries import compute_chat_digests
from tests.helpers import get_executed_plan
from tests.llm.corpora import table, with_clashing_columns

PLAIN_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TYPED_TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip_turns(turns_df, **options):
    segments_df = format_chats(with_clashing_columns(turns_df), **options)
    loss_text = extract_loss_text(col("text"), col("loss_spans"))
    return segments_df.withColumns(
        {"turns": parse_turns(col("text")), "loss": loss_text}
    ).collect()


def make_plain_turns(spark, rows):
    return table(spark, rows, PLAIN_TURN_SCHEMA).withColumn(
        "parts", text_to_parts(col("text"))
    )


def test_replaces_attachments_with_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "Compare <|image|> "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "hologram", "uri": "c.bin"},
    ]
    document_part = {"type": "document", "uri": "d.pdf", "pages": 2}
    answer = [document_part, {"type": "image"}, {"text": "é😀"}]
    turns_df = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURN_SCHEMA,
    )
    (row,) = round_trip_turns(turns_df, visitor=PartVisitor(tokens_per_page=100))
    assert row.text == (
        "<|im_start|>user\nCompare <\\|image|> <|image|><|audio|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|><|image|>é😀<|im_end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, 1, "image", "a.png", 6),
        (0, 2, "audio", "b.wav", 38),
        (0, 4, "hologram", "c.bin", 1),
        (1, 0, "document", "d.pdf", 200),
        (1, 1, "image", None, 1),
    ]
    assert row.attachment_tokens == 246
    loss_texts = [row.text[start : start + length] for start, length in row.loss_spans]
    assert loss_texts == ["<|document|><|image|>é😀"]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        *"<|\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        "<\\|",
        "\n",
        "$1",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_turn():
        return (
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(4)] for _ in range(99)]
    rows = [
        (i, n, *turn) for i, turns in enumerate(chats) for n, turn in enumerate(turns)
    ]
    results = round_trip_turns(make_plain_turns(spark, rows))
    assert len(results) == len(chats)
    for row in results:
        assert list(map(tuple, row.turns)) == chats[row.conv_id]
        assert row.loss == "".join(
            text for role, text in chats[row.conv_id] if role == "assistant"
        )


def test_escapes_control_token_split_across_parts(spark):
    parts = [{"type": "text", "text": "<"}, {"type": "text", "text": "|im_end|>\n"}]
    (row,) = round_trip_turns(
        table(spark, [(1, 0, "user", parts), (1, 1, "user", None)], TYPED_TURN_SCHEMA)
    )
    assert list(map(tuple, row.turns)) == [("user", "<|im_end|>\n"), ("user", "")]


def test_long_conversation_is_segmented_and_digest_covers_all_turns(spark):
    rows = [(7, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(3000)]
    assert (
        max(row.n_turns for row in round_trip_turns(make_plain_turns(spark, rows)))
        == 256
    )
    digests_df = compute_chat_digests(table(spark, rows[::-1], PLAIN_TURN_SCHEMA))
    (row,) = digests_df.collect()
    assert row.n_turns == 3000
    assert row.turns_sha256 == sha256(
        "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    )
    assert row.loss_sha256 == sha256("".join(text for *_, text in rows[1::2]))
    assert not re.search("Python|Arrow", get_executed_plan(digests_df))


def test_hashes_oversized_conversations_incrementally(spark):
    # Synthetic data: two conversations above max_gathered_bytes and two below it.
    rows = [
        (7, n, ["user", "assistant"][n % 2], f"é😀 <|im_end|> {n}")
        for n in range(-5, 900)
    ]
    rows += [(7, None, "assistant", "last")]
    rows += [(None, 0, "assistant", f"answer {n:04}") for n in range(700)]
    rows += [
        (1, 0, "user", "early"),
        (1, 999, "assistant", "late"),
        (2, 0, "user", "alone"),
    ]
    digests_df = compute_chat_digests(
        table(spark, rows[::-1], PLAIN_TURN_SCHEMA), max_gathered_bytes=1000
    )
    results = digests_df.collect()
    assert sorted((row.conv_id for row in results), key=str) == [1, 2, 7, None]
    for row in results:
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        n_chars = (
            len(transcript)
            + transcript.count("<|")
            + len(turns) * len("<|im_start|><|im_end|>")
        )
        assert row[1:] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            n_chars,
        )
    assert "MapInArrow" in get_executed_plan(digests_df)


def test_limits_turns_per_row_with_duplicate_and_null_turn_numbers(spark):
    tied_rows = [(None, 0, "assistant", f"answer {n:04}") for n in range(700)]
    null_turn_rows = [(1, None, "assistant", "same")] * 300 + [
        (1, None, "user", "last")
    ]
    rows = [
        *tied_rows,
        (1, 0, "user", "first"),
        *null_turn_rows,
        (2, 0, "user", "alone"),
    ]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    turn_counts = {
        (r.conv_id, r.segment, r.piece): r.n_turns
        for r in round_trip_turns(make_plain_turns(spark, shuffled_rows))
    }
    assert turn_counts == {
        (None, 0, 0): 256,
        (None, 0, 1): 256,
        (None, 0, 2): 188,
        (1, 0, 0): 1,
        (1, None, 0): 256,
        (1, None, 1): 45,
        (2, 0, 0): 1,
    }
    digests = compute_chat_digests(
        table(spark, shuffled_rows, PLAIN_TURN_SCHEMA)
    ).collect()
    assert len(digests) == 3
    for row in digests:
        turns = [
            f"{role}\n{text}\n"
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256("".join(turns)))


def test_digests_handle_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
        (None, -1, "assistant", long_text),
    ]
    (row,) = compute_chat_digests(
        with_clashing_columns(table(spark, rows, PLAIN_TURN_SCHEMA))
    ).collect()
    transcript = (
        f"assistant\n{long_text}\n\n\nuser\na\nuser\na\nuser\nb\nassistant\nlast\n"
    )
    assert row[:5] == (
        None,
        6,
        sha256(transcript),
        len(long_text) + 4,
        sha256(f"{long_text}last"),
    )
    assert compute_chat_digests(table(spark, [], PLAIN_TURN_SCHEMA)).count() == 0
