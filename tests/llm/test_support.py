"""Test packed shuffles, stored hash arrays, connected components, staging tables and tokenizers."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from tests.llm.corpora import create_df, edge_case_documents, sorted_tuples
from tickpane.llm.support import hash_arrays
from tickpane.llm.support.arrays import hash_rows
from tickpane.llm.support.components import connected_components
from tickpane.llm.support.exchange import PARCEL_SCHEMA, Exchange, reduce_buckets
from tickpane.llm.support.hash_arrays import HashArrays
from tickpane.llm.support.staging import Staging
from tickpane.llm.support.vocabularies import (
    BatchEncoder,
    BytePairTokenizer,
    vocabulary_path,
)


@pytest.mark.parametrize(
    "exchange", [Exchange(0), Exchange(5), Exchange(5, bits_per_hop=2)]
)
def test_shuffle_routes_each_record_to_its_bucket_exactly_once(spark, exchange):
    def partition_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy() * 2**31
            yield exchange.send(hash_rows([values]), [values])

    def collect_bucket(bucket, columns):
        return pa.record_batch(
            {"bucket": [bucket], "values": [np.sort(np.int64(columns[0]))]}
        )

    shuffle_blocks_df = spark.range(-500, 1500, numPartitions=4).mapInArrow(
        partition_batches, PARCEL_SCHEMA
    )
    result_df = reduce_buckets(
        exchange, shuffle_blocks_df, collect_bucket, "bucket long, values array<long>"
    )
    values = np.arange(-500, 1500) * 2**31
    buckets = exchange.bucket_of(hash_rows([values]))
    expected = [
        (bucket, values[buckets == bucket].tolist())
        for bucket in range(2**exchange.bits)
    ]
    assert sorted_tuples(result_df) == sorted_tuples(expected)


@pytest.mark.parametrize("whole_hashes", [False, True])
@pytest.mark.parametrize("mounted", [False, True])
def test_hash_array_lookup_returns_stored_values(
    spark, tmp_path, monkeypatch, whole_hashes, mounted
):
    if not mounted:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_resolve", lambda uri: (remote_fs, uri.lstrip("/"))
        )
    keys = np.arange(20_000)
    keys = keys[np.argsort(hash_rows([keys]))]
    hashes = hash_rows([keys])
    stored_mask = (keys % 2 == 1) & (hashes >> 62 < 3)
    table = HashArrays(str(tmp_path), shard_bits=2, width=2, whole_hashes=whole_hashes)
    for shard in (0, 1, 2, 2):
        shard_mask = stored_mask & (hashes >> 62 == shard)
        table.write_shard(
            shard, hashes[shard_mask], [keys[shard_mask] % 5, keys[shard_mask] << 30]
        )
    assert np.array_equal(
        table.lookup(hashes), np.stack([keys % 5, keys << 30]) * stored_mask
    )


def test_connected_components_of_long_path_clique_and_self_loop(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((a, b) for a in (50, 51, 52) for b in (50, 51, 52)),
        (60, 60),
    ]
    with Staging(spark) as staging:
        edges_df = create_df(spark, edges, node=pa.int64(), other=pa.int64())
        components_df = connected_components(edges_df, staging)
        assert sorted_tuples(components_df) == sorted_tuples(
            [*((node, 0) for node in range(1, 40)), (51, 50), (52, 50)]
        )


def test_staging_tables_are_deleted_on_discard_or_context_exit(spark):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with Staging(spark) as staging:
        first_df = staging.table(spark.range(3))
        second_df = staging.table(first_df.filter("id > 0"))
        staging.discard(first_df)
        assert second_df.count() == 2 and not get_first_file(first_df).exists()
    assert not get_first_file(second_df).exists()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    texts = [text and text[:3000] for _, text in edge_case_documents()]
    texts += [
        "Stop.! É?, don't... 'Re, 3.5; ×. .,",
        "<|startoftext|>Word.<|endoftext|>.",
    ]
    path = vocabulary_path(name)
    encode = BatchEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for batch in (texts[:3], texts, texts[::-1]):
        token_ids, offsets = encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_bpe_tokenizer_matches_reference_and_handles_long_whitespace(byte_vocabulary):
    tokenizer = BytePairTokenizer(byte_vocabulary)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for run_length in (1, 2, 256, 257, 258, 700):
        text = f"It's{' ' * run_length}café{chr(10) * run_length}42{' ' * run_length}"
        assert tokenizer.encode(text).tolist() == reference_tokenizer.encode(text).ids
    text = " " * 1_100_000 + "end"
    assert tokenizer.decode(tokenizer.encode(text)) == text
