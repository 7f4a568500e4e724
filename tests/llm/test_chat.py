"""Example-based and round-trip tests for prefix trees. All conversations are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_df,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tickpane.llm.chat import build_prefix_trees, decode_conversations
from tickpane.llm.chat_audit import digest_conversations
from tickpane.llm.chat_template import (
    FOREIGN_CONTROL_TOKENS,
    SPECIAL_TOKENS,
    ChatTemplate,
)


@pytest.fixture(scope="module")
def template(byte_vocabulary):
    return ChatTemplate(byte_vocabulary)


def create_turns_df(spark, rows):
    int_type, str_type = pa.int64(), pa.string()
    return create_df(
        spark, rows, conv_id=int_type, turn=int_type, role=str_type, text=str_type
    )


def conversations_to_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def decode_turns(trees_df, template):
    rows = decode_conversations(trees_df, template).collect()
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*SPECIAL_TOKENS, *FOREIGN_CONTROL_TOKENS, *"\\<>[/s|\né"])
    ).map("".join)
)
def test_control_tokens_are_escaped_and_content_round_trips(template, content):
    assert not any(
        token in template.escape(content)
        for token in SPECIAL_TOKENS + FOREIGN_CONTROL_TOKENS
    )
    ids, loss_mask = template.encode_turn("assistant", content)
    assert list(template.decode_turns(ids)) == [("assistant", content)]
    assert template.content(ids[loss_mask]) == content
    assert template.render(ids) == f"<s>assistant<|text|>{template.escape(content)}</s>"


def test_prefix_tree_preserves_token_context_and_loss_weights(spark, template):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    conversations = {
        conv_id: [("system", "Be brief.")]
        + [
            (role, rng.choice(["yes", "not at all"]))
            for role in roles[: rng.randrange(6)]
        ]
        for conv_id in range(40)
    }
    (tree,) = build_prefix_trees(
        conversations_to_df(spark, conversations), template
    ).collect()
    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert len(tree.nodes) == len(prefixes)
    assert [node.start for node in tree.nodes] == [0] + [
        node.end for node in tree.nodes[:-1]
    ]
    expected_weights = [0] * len(tree.token_ids)
    for conv_id, last_node_index in tree.conversations:
        last_node = tree.nodes[last_node_index]
        path_indices = [
            i
            for span in [*last_node.ancestors, last_node]
            for i in range(span.start, span.end)
        ]
        encoded_turns = [
            template.encode_turn(*turn) for turn in conversations.pop(conv_id)
        ]
        expected_tokens = [pair for turn in encoded_turns for pair in zip(*turn)]
        assert [tree.token_ids[i] for i in path_indices] == [
            token for token, _ in expected_tokens
        ]
        assert [tree.position_ids[i] for i in path_indices] == list(
            range(len(expected_tokens))
        )
        for i, (_, is_target) in zip(path_indices, expected_tokens):
            expected_weights[i] += is_target
    assert tree.loss_weights == expected_weights and not conversations


def test_skewed_prefix_is_split_into_bounded_trees(spark, many_tasks, template):
    conversations = {
        conv_id: [("system", "Be brief."), ("user", random_text(5, conv_id % 100))]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("system", "Be brief."),
        ("user", random_text(20_000, seed=0)),
    ]
    trees_df = build_prefix_trees(
        conversations_to_df(spark, conversations), template, tree_tokens=200
    )
    assert decode_turns(trees_df, template) == conversations
    stat_exprs = "size(token_ids)", "size(conversations)", "spark_partition_id()"
    tree_stats = trees_df.selectExpr(*stat_exprs).collect()
    assert all(
        n_tokens <= 200 or n_conversations == 1
        for n_tokens, n_conversations, _ in tree_stats
    )
    assert (
        len(tree_stats) < 40
        and len({partition_id for *_, partition_id in tree_stats}) > 4
    )


def test_oversized_conversation_is_split_into_chain_of_bounded_trees(
    spark, many_tasks, template
):
    long_conversation = [
        (("user", "assistant")[i % 2], f"{random_text(3, i)} </s>") for i in range(600)
    ]
    conversations = {
        1: long_conversation,
        2: long_conversation[:2],
        3: long_conversation[:100],
    }
    trees_df = build_prefix_trees(
        conversations_to_df(spark, conversations), template, 200, whole_bytes=2000
    )
    chains = {conv_id: [] for conv_id in conversations}
    for tree in trees_df.orderBy("context_tokens").collect():
        ((conv_id, _),) = tree.conversations
        assert (tree.context_tokens, tree.is_cut) == (
            len(chains[conv_id]),
            conv_id != 2,
        )
        assert (
            tree.position_ids == list(range(len(tree.token_ids)))
            and len(tree.token_ids) <= 200
        )
        chains[conv_id] += zip(tree.token_ids, tree.loss_weights)
    digests = {
        row.conv_id: row for row in digest_conversations(trees_df, template).collect()
    }
    for conv_id, turns in conversations.items():
        assert chains[conv_id] == [
            pair for turn in turns for pair in zip(*template.encode_turn(*turn))
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, target_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        )
        assert digests[conv_id][1:5] == (
            len(turns),
            transcript_hash,
            len(target_text),
            target_hash,
        )


def test_splitting_preserves_digests_of_edge_case_conversations(
    spark, many_tasks, template
):
    rows = [
        (1, turn, "assistant", text)
        for turn in (None, 5, 5, -1)
        for text in (None, "é", "z")
    ]
    rows += [
        (2, 0, None, random_text(2000, seed=0)),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    turns_df = with_conflicting_columns(create_turns_df(spark, rows))
    unsplit_digests, split_digests = (
        sorted_tuples(
            digest_conversations(
                build_prefix_trees(turns_df, template, 10, whole_bytes), template
            )
        )
        for whole_bytes in (2**20, 0)
    )
    assert split_digests == unsplit_digests and len(split_digests) == 4


def test_handles_edge_case_turns(spark, template):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "z"),
        (1, 5, "assistant", "z"),
        (1, -1, None, None),
        (None, 0, "</s>", ""),
        (None, 1, "</s>", ""),
    ]
    trees_df = build_prefix_trees(
        with_conflicting_columns(create_turns_df(spark, rows)), template
    )
    assert decode_turns(trees_df, template) == {
        1: [
            ("", ""),
            ("assistant", "z"),
            ("assistant", "z"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("</s>", "")],
    }
    assert {
        row.learned_text for row in decode_conversations(trees_df, template).collect()
    } == {"zz", ""}


def test_empty_input_returns_no_rows(spark, template):
    assert (
        decode_turns(build_prefix_trees(create_turns_df(spark, []), template), template)
        == {}
    )
