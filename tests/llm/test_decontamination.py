"""Tests for benchmark decontamination, using injected leaks and exact edit distances."""

import random

import pyarrow as pa
import pytest

from tests.llm.brute_force import edit_distance, substring_distance
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tickpane.llm.decontamination import (
    ItemIndex,
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_ITEMS = [random_text(12 + 2 * i, seed=100 + i) for i in range(20)]


def benchmark(spark, items):
    return create_df(spark, list(items), item_id=pa.int64(), text=pa.string())


def add_typos(text: str, n_edits: int, seed: int) -> str:
    """A deliberately corrupted copy, with letters dropped, changed and added."""
    rng, chars = random.Random(seed), list(text)
    for position in rng.sample(
        [i for i, char in enumerate(text) if char != " "], n_edits
    ):
        chars[position] = rng.choice(["", "q", "q" + chars[position]])
    return " ".join("".join(chars).split())


def test_leaks_at_edit_limit_meet_target_recall_with_exact_distances():
    injected_item_ids = [i % len(BENCHMARK_ITEMS) for i in range(300)]
    texts = [
        f"{random_text(5, seed)} {add_typos(BENCHMARK_ITEMS[item_id], len(BENCHMARK_ITEMS[item_id]) // 10, seed)} {random_text(5, -seed)}"
        for seed, item_id in enumerate(injected_item_ids, 1000)
    ]
    matches = (
        ItemIndex(pa.array(BENCHMARK_ITEMS), LeakSearchSettings())
        .matches(pa.array(texts))
        .tolist()
    )
    assert len(matches) >= 0.95 * len(texts)
    assert all(
        item_id == injected_item_ids[text_index] for text_index, item_id, *_ in matches
    )
    for text_index, item_id, edits, start, end in matches[:20]:
        assert edits == substring_distance(BENCHMARK_ITEMS[item_id], texts[text_index])
        assert edits >= edit_distance(
            BENCHMARK_ITEMS[item_id], texts[text_index][start:end]
        )


def test_higher_edit_rate_needs_more_repetitions_or_warns_about_recall():
    search_settings = (
        LeakSearchSettings(edit_rate, sampled_steps=14) for edit_rate in (0.02, 0.2)
    )
    strict_index, lenient_index = (
        ItemIndex(pa.array(BENCHMARK_ITEMS), settings) for settings in search_settings
    )
    assert len(strict_index.repetitions) < len(lenient_index.repetitions)
    with pytest.warns(UserWarning, match="recall"):
        ItemIndex(pa.array(BENCHMARK_ITEMS), LeakSearchSettings(0.4, max_repetitions=1))


@pytest.mark.filterwarnings("ignore:edited items")
def test_finds_items_of_any_length_and_without_spaces():
    items = [
        "9",
        "x7",
        "rhododendron",
        random_text(20, seed=0).replace(" ", ""),
        random_text(9000, seed=1),
    ]
    texts = [f"1 {item} 2" for item in items] + [f"1 {items[3][3:]} 2"]
    matches = ItemIndex(pa.array(items), LeakSearchSettings(max_repetitions=4)).matches(
        pa.array(texts)
    )
    assert matches[:, :3].tolist() == [*([i, i, 0] for i in range(5)), [5, 3, 3]]


@pytest.mark.parametrize("block_bytes", [1500, 2**21])
def test_ignores_case_and_formatting_but_rejects_partial_items(spark, block_bytes):
    reformatted_item = (
        BENCHMARK_ITEMS[3].replace(" ", ",\n ").replace("é", "É").replace("a", "A")
    )
    rows = [
        (1, f"Ünï 🙂: {reformatted_item}!"),
        (
            2,
            f"{random_text(3000, seed=0)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[19]} {BENCHMARK_ITEMS[0]}",
        ),
        (3, f"{BENCHMARK_ITEMS[10][:100]} {random_text(40, seed=1)}"),
        (4, "前置き吾輩は猫である名前はまだ無い"),
    ]
    items_df = benchmark(
        spark, enumerate([*BENCHMARK_ITEMS, "吾輩は猫である名前はまだ無い"])
    )
    leaks = sorted_tuples(
        find_leaks(
            create_df(spark, rows),
            items_df,
            LeakSearchSettings(block_bytes=block_bytes),
        )
    )
    passages = [
        (doc_id, item_id, dict(rows)[doc_id][start:end])
        for doc_id, item_id, _, start, end in leaks
    ]
    exact_matches = [
        (2, 0, BENCHMARK_ITEMS[0]),
        (2, 19, BENCHMARK_ITEMS[19]),
        (4, 20, rows[3][1][3:]),
    ]
    assert passages == [(1, 3, reformatted_item), *exact_matches]


def test_drops_only_contaminated_rows_with_edge_case_inputs(spark):
    rows = edge_case_documents()
    leaked_text = random_text(20, seed=1)
    items_df = benchmark(
        spark, [(1, None), (2, ""), (3, "?!"), (None, leaked_text), (None, leaked_text)]
    )
    docs = with_conflicting_columns(create_df(spark, rows))
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(items_df), LeakSearchSettings(block_bytes=100)
    )
    assert clean_df.columns == docs.columns
    expected = [row for row in rows if leaked_text not in (row[1] or "")]
    assert len(expected) == len(rows) - 4
    assert sorted_tuples(clean_df.select("doc_id", "text")) == sorted_tuples(expected)


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            create_df(spark, []), benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    docs = create_df(spark, [(1, BENCHMARK_ITEMS[0]), (2, None)])
    assert find_leaks(docs, benchmark(spark, [])).collect() == []
