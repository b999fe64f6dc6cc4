"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_dicts, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, sample_dir
from threadmill.llm.chat import ChatTemplate, digest_conversations, format_conversations
from threadmill.llm.queries import conversation_digests
from threadmill.llm.queries_sql import CONVERSATION_DIGESTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*ChatTemplate().controls, *"<|>/s\\\n[é\U0001f600", "INST]"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
CONVERSATIONS = st.lists(
    st.tuples(st.just("assistant") | TEXTS, TEXTS), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=300)
@given(st.lists(CONVERSATIONS, min_size=1, max_size=3))
def test_template_round_trips_and_prevents_turn_injection(conversations):
    template = ChatTemplate()
    turn_lists = pa.array(
        [[{"role": r, "text": t} for r, t in turns] for turns in conversations]
    )
    for original, row in zip(
        conversations, template.assemble(turn_lists).to_pylist(), strict=True
    ):
        assert template.parse(row["text"]) == original
        loss_texts = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert [*map(template.unescape, loss_texts)] == [
            t for r, t in original if r == "assistant"
        ]
        assert not any(
            control in text for control in template.controls for text in loss_texts
        )


def test_rejects_template_vulnerable_to_injection():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(after_text="\n\n")


def test_output_format_turn_order_and_null_handling(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 10, "assistant", "é</s>"),
        (1, 9, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "id", "part", "turns"
    )
    null_id_row, valid_id_row = collect_dicts(
        format_conversations(turns_df).orderBy("conv_id")
    )
    assert null_id_row["text"] == "<|user|>\na</s>\n<|user|>\na</s>\n<|user|>\nb</s>\n"
    assert valid_id_row == {
        "conv_id": 1,
        "part": 0,
        "text": "<||>\n</s>\n<|assistant|>\né<\\/s></s>\n<|user|>\nlast</s>\n",
        "n_turns": 3,
        "loss_spans": [{"start": 24, "end": 30}],
    }


def test_splits_large_conversation_into_parts_without_data_loss(either_size):
    texts = [*EDGE_CASE_TEXTS, *(f"turn {n}" for n in range(2_000))]
    rows = [
        (None, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]
    turns_df = make_df(
        either_size, TURNS_SCHEMA, [*reversed(rows), (2, 0, "user", "short")]
    )
    parts_df = format_conversations(turns_df, part_bytes=5_000)
    assert parts_df.filter("conv_id IS NULL").count() > 10

    short_row, long_row = collect_sorted_rows(digest_conversations(parts_df))
    plain_text = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    loss_text = "".join(text or "" for text in texts[1::2])
    digests = (sha256(text.encode()).hexdigest() for text in (plain_text, loss_text))
    assert long_row[:5] == (
        None,
        len(rows),
        next(digests),
        len(loss_text),
        next(digests),
    )
    assert [short_row, long_row] == collect_sorted_rows(
        digest_conversations(format_conversations(turns_df))
    )


def test_empty_input(spark):
    assert digest_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_matches_sql_on_sample_data(spark):
    sf_dir = sample_dir("sf0.001")
    assert (
        assert_matches_sql(
            conversation_digests(spark, sf_dir), CONVERSATION_DIGESTS, sf_dir
        )
        > 1
    )
