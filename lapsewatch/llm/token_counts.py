"""Exact token counts for a byte-level BPE tokenizer, compiled into two deterministic transducers.

The *splitter* (pre-tokenizer) reads character classes and marks where the tokenizer's split pattern
starts a new piece. The *merger* reads the marked bytes. Its state is the pending bytes whose
tokenization can still change, and each transition emits the number of tokens that are final
regardless of later input (Berglund, Martens and van der Merwe 2024). The token list is never built.
"""

import json
import os
import re
from enum import Enum, IntEnum, auto
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from lapsewatch.llm.batches import map_text_batches, segment_sums
from lapsewatch.llm.transducers import Transducer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Sentinels for an added token and the end of a text. Neither byte occurs in valid UTF-8.
_ADDED_TOKEN, _TEXT_END = 0xFE, 0xFF
_PIECE_START_FLAG = 0x100
# Splitter output flags: a piece starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2
_MAX_CACHE_SIZE = 1 << 18


class _CharClass(IntEnum):
    """Character classes, with separate ones for the contractions 's 't 'm 'd 're 've 'll."""

    OTHER = 0
    BREAK = auto()
    SPACE = auto()
    BLANK = auto()
    DIGIT = auto()
    QUOTE = auto()
    LETTER = auto()
    STMD = auto()
    RV = auto()
    E = auto()
    L = auto()


class _PieceState(Enum):
    """Splitter state, describing the contents of the current piece so far."""

    NOTHING = auto()
    LETTERS = auto()
    DIGITS = auto()
    OTHERS = auto()
    SPACE = auto()
    BLANK = auto()
    BLANKS_THEN_SPACE = auto()
    BLANKS = auto()
    QUOTE = auto()
    QUOTE_RV = auto()
    QUOTE_L = auto()


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    ``tokenizer_file`` defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR`` and only needs to be
    readable on the driver. An added token that appears in a text counts as one token. Null and
    empty texts have zero tokens. Each row is counted independently, regardless of its other
    columns, and empty input is supported.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    merges, added_tokens = _read_tokenizer(path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"parts": (merges, added_tokens, _build_char_class_table())}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse the broadcast value across tasks, so compiled transitions stay cached.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = _TokenCounter(*broadcast.value["parts"])
        return pa.array(
            broadcast.value["counter"].count(texts.cast(pa.binary()).to_pylist())
        )

    return docs.withColumn("n_tokens", map_text_batches(count_batch, "long", "text"))


def _read_tokenizer(path: str) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Read a tokenizer file and return its merges in rank order and its added tokens."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        spec["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # The file encodes printable Latin-1 bytes as themselves, and the rest starting at U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    byte_decoder = dict(enumerate(sorted(set(range(256)).difference(printable)), 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in added_tokens]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its `_CharClass`, using the tokenizer regex engine's Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, _CharClass.OTHER, np.uint8)
    negated_patterns = {
        _CharClass.LETTER: r"\P{L}+",
        _CharClass.DIGIT: r"\P{N}+",
        _CharClass.BLANK: r"\S+",
    }
    for char_class, pattern in negated_patterns.items():
        chars = normalizers.Replace(Regex(pattern), "").normalize_str(all_chars)
        table[_code_points(chars)] = char_class
    overrides = {
        _CharClass.SPACE: " ",
        _CharClass.QUOTE: "'",
        _CharClass.STMD: "stmd",
        _CharClass.RV: "rv",
        _CharClass.E: "e",
        _CharClass.L: "l",
        _CharClass.BREAK: bytes([_ADDED_TOKEN, _TEXT_END]).decode(
            errors="surrogateescape"
        ),
    }
    for char_class, chars in overrides.items():
        table[_code_points(chars)] = char_class
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _pretokenize_transition(piece: _PieceState, kind: int) -> tuple[_PieceState, int]:
    """Return the splitter's next state and piece-start flags for a character of class ``kind``.

    A piece is a contraction, whitespace, or a run of one class with an optional leading space.
    """
    is_whitespace = kind in (_CharClass.SPACE, _CharClass.BLANK)
    run_state = _PieceState.LETTERS if kind >= _CharClass.LETTER else _PieceState.OTHERS
    run_state = _PieceState.DIGITS if kind == _CharClass.DIGIT else run_state
    run_state = None if is_whitespace or kind == _CharClass.BREAK else run_state
    contractions = {
        (_PieceState.QUOTE, _CharClass.STMD): _PieceState.NOTHING,
        (_PieceState.QUOTE, _CharClass.RV): _PieceState.QUOTE_RV,
        (_PieceState.QUOTE, _CharClass.L): _PieceState.QUOTE_L,
        (_PieceState.QUOTE_RV, _CharClass.E): _PieceState.NOTHING,
        (_PieceState.QUOTE_L, _CharClass.L): _PieceState.NOTHING,
    }
    if (piece, kind) in contractions:
        return contractions[piece, kind], 0
    if is_whitespace and piece in (
        _PieceState.SPACE,
        _PieceState.BLANK,
        _PieceState.BLANKS_THEN_SPACE,
        _PieceState.BLANKS,
    ):
        return (
            _PieceState.BLANKS_THEN_SPACE
            if kind == _CharClass.SPACE
            else _PieceState.BLANKS
        ), 0

    flags = 0
    if piece == _PieceState.QUOTE:
        piece = _PieceState.OTHERS
    elif piece in (_PieceState.QUOTE_RV, _PieceState.QUOTE_L):
        # The contraction did not match, so the previous letter started a new word.
        piece, flags = _PieceState.LETTERS, _BEFORE
    elif run_state and piece in (_PieceState.BLANKS_THEN_SPACE, _PieceState.BLANKS):
        # When non-whitespace follows a whitespace run, the run's last character starts a new piece.
        piece = _PieceState.BLANK if piece == _PieceState.BLANKS else _PieceState.SPACE
        flags = _BEFORE
    if run_state and piece in (run_state, _PieceState.SPACE):
        return run_state, flags
    start_states = {
        _CharClass.SPACE: _PieceState.SPACE,
        _CharClass.BLANK: _PieceState.BLANK,
        _CharClass.QUOTE: _PieceState.QUOTE,
    }
    return start_states.get(kind) or run_state or _PieceState.NOTHING, flags | _HERE


class _BpeMergeTransition:
    """Map pending bytes and a marked byte to the new pending bytes and the finalized token count."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_rank = len(merges)
        tokens = map(b"".join, merges)
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._remembered: dict[bytes, int] = {}

    def __call__(self, pending: bytes, symbol: int) -> tuple[bytes, int]:
        byte = symbol % _PIECE_START_FLAG
        if symbol >= _PIECE_START_FLAG:
            next_pending, emitted = self(b"", byte)
            return next_pending, emitted + self._token_ends(pending).bit_count()
        if byte in (_ADDED_TOKEN, _TEXT_END):
            return b"", int(byte == _ADDED_TOKEN)
        pending += bytes([byte])
        # For any later input, either a token ends here or one continues from an earlier byte, and
        # the bytes before that token merge independently. Boundaries common to all cases are final.
        final_ends = self._token_ends(pending)
        for start in range(len(pending)):
            if final_ends and pending[start:] in self._unfinished:
                final_ends &= self._token_ends(pending[:start])
        return pending[final_ends.bit_length() :], final_ends.bit_count()

    def _token_ends(self, piece: bytes) -> int:
        """Return a bitmask of the bytes in ``piece`` that end a token after applying all merges."""
        end_mask = self._remembered.get(piece)
        if end_mask is None:
            parts = [piece[i : i + 1] for i in range(len(piece))]
            while ranks := [
                self._ranks.get(pair, self._no_rank) for pair in pairwise(parts)
            ]:
                i = ranks.index(min(ranks))
                if ranks[i] == self._no_rank:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(self._remembered) >= _MAX_CACHE_SIZE:
                self._remembered.clear()
            end_mask = sum(1 << end - 1 for end in accumulate(map(len, parts)))
            self._remembered[piece] = end_mask
        return end_mask


class _TokenCounter:
    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        added_tokens: list[bytes],
        char_classes: np.ndarray,
    ):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = char_classes
        self._splitter = Transducer(_PieceState.NOTHING, _pretokenize_transition)
        self._merger = Transducer(b"", _BpeMergeTransition(merges))

    def count(self, texts: list[bytes]) -> np.ndarray:
        stream = self._added.sub(
            bytes([_ADDED_TOKEN]), bytes([_TEXT_END]).join([*texts, b""])
        )
        code_points = _code_points(stream.decode(errors="surrogateescape"))
        flags = self._splitter.run(self._kinds[code_points])
        char_starts_piece = flags & _HERE > 0
        char_starts_piece[:-1] |= flags[1:] & _BEFORE > 0

        stream_bytes = np.frombuffer(stream, np.uint8)
        byte_starts_piece = np.zeros(len(stream_bytes), bool)
        byte_starts_piece[stream_bytes & 0xC0 != 0x80] = char_starts_piece
        emitted = self._merger.run(
            byte_starts_piece * np.uint16(_PIECE_START_FLAG) | stream_bytes
        )
        offsets = np.append(0, np.flatnonzero(stream_bytes == _TEXT_END) + 1)
        return segment_sums(emitted, offsets, np.int64)
