import os
import random
from unittest.mock import patch

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapsewatch.llm import transducers
from lapsewatch.llm.token_counts import DEFAULT_TOKENIZER, count_tokens
from lapsewatch.llm.transducers import Transducer
from tests.llm.support import create_documents_df, make_edge_case_rows, read_stored_rows

# Text fragments that exercise the different branches of the pre-tokenizer regex.
FRAGMENTS = [
    *"''' stmdrvelSx1²٣.!-=é世😀́\n\t\r\x00\x1c\x85\xa0 ᠎​﻿\U00011f04",
    *("'re", "'ll", "  ", "\n\n", " the", "ing", "000", "<|endoftext|>", "<|endof"),
]


def assert_counts_match_tokenizer(spark, rows: list[tuple]) -> None:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    token_counts = (
        count_tokens(create_documents_df(spark, rows))
        .select("text", "n_tokens")
        .collect()
    )
    assert len(token_counts) == len(rows)
    for text, count in token_counts:
        assert count == len(
            tokenizer.encode(text or "", add_special_tokens=False)
        ), repr(text)[:99]


def test_sample_and_edge_case_rows(spark, small_data):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    rows += read_stored_rows(small_data, "pages", "page_id", "html")
    assert_counts_match_tokenizer(spark, rows + make_edge_case_rows())


def test_special_characters_and_long_runs(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(12_000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts += ["a".join(map(chr, rng.sample(code_points, 40))) for _ in range(300)]
    patterns = ("a", "ab", "-", "= ", " ", "\n", "0", "é")
    texts += [pattern * n_repeats for pattern in patterns for n_repeats in (257, 9001)]
    assert_counts_match_tokenizer(spark, list(enumerate([*texts, "x" + "a" * 700_001])))


def test_scan_is_exact_for_non_synchronizing_transducer():
    def sum_with_carry(total: int, symbol: int) -> tuple[int, int]:
        return (total + symbol) % 7, (total + symbol) // 7

    symbols = np.random.default_rng(1).integers(0, 20, 5000, np.uint8)
    with patch.multiple(transducers, _SYMBOLS_PER_SCAN=1500, MAX_TRANSITIONS=10):
        carries = Transducer(0, sum_with_carry).run(symbols)
    assert np.cumsum(carries).tolist() == (np.cumsum(symbols) // 7).tolist()


def test_empty_table_and_unsupported_tokenizer(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []
    unsupported_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(create_documents_df(spark, []), unsupported_path)
