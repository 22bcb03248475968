import random
from unittest.mock import patch

import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import suffix_tree
from lapsewatch.llm.batches import split_words
from lapsewatch.llm.word_hashes import hash_words


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x00\x08\x0e\x1f\x85\xa0é語"), min_size=1))
@settings(deadline=None)
def test_hash_words_matches_split_then_hash(texts):
    words, (hashes, bounds) = split_words(pa.array(texts)), hash_words(pa.array(texts))
    assert hashes.tolist() == words.hashes().tolist()
    assert bounds.tolist() == words.bounds.tolist()


def test_hashes_match_xxh3_across_word_lengths():
    # Synthetic words of random printable ASCII characters.
    rng = random.Random(1)
    words = [bytes(rng.choices(range(33, 127), k=n % 20 + 1)) for n in range(40_000)]
    hashes, _ = hash_words(pa.array([b" ".join(words).decode()]))
    assert hashes.tolist() == list(map(xxhash.xxh3_64_intdigest, words))


def test_suffix_tree_uses_vectorized_hashing_for_short_words():
    with patch.object(xxhash, "xxh3_64_intdigest", return_value=0) as mock_scalar_hash:
        suffix_tree._hash_ngrams(pa.array(["a few unremarkable words"]), 2)
    mock_scalar_hash.assert_not_called()
