import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closecast.llm import packing, tokens
from closecast.llm.packing import PackingConfig
from tests.llm import made_up

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'<>.é漢1",
    "  ",
    "'s",
    "the",
    " < >",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.ByteLevelTokenizer()


@pytest.fixture(scope="module")
def library_ids():
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_FILE)
    )
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_tokenizers_library(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts).cast(pa.binary()), end_id=1).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.ByteLevelTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("windows", [2, 3, 7])
def test_karmarkar_karp_partition_sums_match_reference(windows):
    lengths = np.random.default_rng(windows).integers(1, 10**9, 40)
    partials = [[n] + [0] * (windows - 1) for n in lengths.tolist()]
    while len(partials) > 1:
        partials.sort(key=lambda sums: max(sums) - min(sums))
        pairs = zip(sorted(partials.pop()), sorted(partials.pop(), reverse=True))
        partials.append([a + b for a, b in pairs])
    assert sorted(
        np.bincount(packing.karmarkar_karp_partition(lengths, windows), lengths)
    ) == sorted(partials[0])


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).lognormal(6.5, 1, 400).astype(int) + 1,
        np.full(400, 1100),
    ],
    ids=["varied", "just over half a window"],
)
def test_padding_is_below_one_percent(lengths):
    bounds, window_ids = packing.plan_packing(lengths, PackingConfig())
    window_lengths = np.bincount(window_ids, np.diff(bounds))
    assert window_lengths.max() <= 2048 and window_lengths.mean() > 0.99 * 2048


def test_adds_windows_when_documents_cannot_be_split():
    bounds, window_ids = packing.plan_packing(
        np.full(9, 1100), PackingConfig(padding_share=1)
    )
    assert np.diff(bounds).tolist() == [1100] * 9 and len(set(window_ids)) == 9


def test_documents_that_fill_their_windows_exactly():
    bounds, window_ids = packing.plan_packing(np.array([2048, 4096]), PackingConfig())
    assert np.diff(bounds).tolist() == [2048] * 3 and window_ids.tolist() == [0, 1, 2]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packs_every_token_exactly_once_without_gaps(
    spark, tokenizer, library_ids, capacity
):
    rows = made_up.make_edge_case_rows()
    segments = packing.pack(
        made_up.table(spark, rows), tokenizer, PackingConfig(capacity)
    ).collect()
    packed, seq_lengths = Counter(), defaultdict(int)
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (
            segment.offset == seq_lengths[segment.sequence_id]
            and segment.length == len(ids) > 0
        )
        seq_lengths[segment.sequence_id] += segment.length
        packed.update(
            (segment.doc_id, segment.doc_tokens, *pair)
            for pair in enumerate(ids, segment.start)
        )
    assert max(seq_lengths.values()) <= capacity
    expected = [(doc_id, library_ids(text)) for doc_id, text, _ in rows]
    assert packed == Counter(
        (n, len(ids), *pair) for n, ids in expected for pair in enumerate(ids)
    )


def test_empty_table(spark, tokenizer):
    assert not packing.pack(made_up.table(spark, []), tokenizer).collect()
