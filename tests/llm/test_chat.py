"""All conversations in these tests are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.chat import (
    PARTS_SCHEMA,
    Flattener,
    ChatTemplate,
    Text,
    format_conversations,
    text_parts,
)
from tallymill.llm.chat_digests import conversation_digests
from tests.llm.support import make_df, prose, yardstick_encoding

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
TEMPLATE = ChatTemplate()

adversarial_texts = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"&#;<[]>/s|91", "INST", "&#91;", "\n"])
).map("".join)
adversarial_turns = st.tuples(
    st.sampled_from(list(TEMPLATE.markers)) | adversarial_texts,
    st.lists(adversarial_texts, max_size=3),
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(adversarial_turns, max_size=4))
def test_text_and_role_cannot_inject_turns(turns):
    flattener = Flattener(TEMPLATE)
    for role, texts in turns:
        flattener.add_turn(None, role, map(Text, texts))
    formatted = "".join(flattener.written)
    assert list(TEMPLATE.read_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    loss_text = "".join(
        TEMPLATE.unescape(formatted[start:end]) for start, end in flattener.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_rejects_template_with_ambiguous_markers():
    with pytest.raises(ValueError, match="could form another"):
        ChatTemplate(markers={"user": ("<<a>", "<a>")})


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See [INST]"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "Here"},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "film"},
    ]
    turns = [
        (1, 1, "assistant", [*assistant_parts, {"text": "."}]),
        (1, 0, "user", user_parts),
    ]
    [row] = format_conversations(
        make_df(spark, f"{TURN_SCHEMA}, parts {PARTS_SCHEMA}", turns)
    ).collect()
    assert row.text == (
        "[INST]See &#91;INST]<|image|><|audio|><|document|>[/INST]<s>Here<|image|><|audio|><|document|>.</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", "."]
    expected_attachments = [
        ("a.png", 0, 6),
        ("b.wav", 0, 38),
        ("c.pdf", 0, 512),
        (None, 1, 1),
        (None, 1, 1),
        (None, 1, 256),
    ]
    assert [
        (attachment.uri, attachment.turn, attachment.tokens)
        for attachment in row.attachments
    ] == expected_attachments
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.offset)
        for attachment in row.attachments
    )
    text_token_count = sum(
        len(yardstick_encoding().encode_ordinary(text))
        for text in ("See &#91;INST]", "Here", ".")
    )
    assert row.n_tokens == text_token_count + 4 + sum(
        tokens for *_, tokens in expected_attachments
    )


def test_turn_order_is_deterministic_with_edge_case_rows_and_conflicting_columns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns += [
        (1, 1, None, None),
        (1, -900, "tool", ""),
        (None, 0, "assistant", "alone"),
    ]
    turns_df = make_df(
        spark, f"{TURN_SCHEMA}, text string, block int, part int", turns
    ).withColumn("parts", text_parts())
    segments = (
        format_conversations(turns_df).orderBy("conv_id", "block", "part").collect()
    )
    assert "".join(row.text for row in segments) == (
        "<s>alone</s>[ROLE]tool[SAYS][/ROLE][INST]a[/INST][INST]a[/INST][INST]b[/INST]"
        "[ROLE][SAYS][/ROLE][INST]last[/INST]"
    )


def test_long_conversation_is_segmented_without_data_loss(spark):
    turns = [
        (7, n, ("user", "assistant")[n % 2], prose(n, 200_000 if n == 5 else 9) + "é")
        for n in range(2_000)
    ]
    turns_df = make_df(spark, f"{TURN_SCHEMA}, text string", turns[::-1]).withColumn(
        "parts", text_parts()
    )
    segments_df = format_conversations(turns_df, segment_chars=2_000)
    assert max(row.n_turns for row in segments_df.select("n_turns").collect()) < 40

    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    answers = "".join(row[3] for row in turns[1::2])
    transcript_digest, answers_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, answers)
    )
    assert conversation_digests(segments_df).first()[:5] == (
        7,
        2_000,
        transcript_digest,
        len(answers),
        answers_digest,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(
            format_conversations(
                make_df(spark, f"{TURN_SCHEMA}, parts {PARTS_SCHEMA}", [])
            )
        ).collect()
        == []
    )
