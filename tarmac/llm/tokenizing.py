"""Tokenizers that are loaded once from a vocabulary file and then broadcast.

A vocabulary has a fixed size, and executors do not need access to the file. Python workers reuse
broadcast values across tasks, so each worker builds the tokenizer and warms its cache only once.
"""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from tarmac.llm.batches import chunk_by_size

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
# Enough for about a million words and their token IDs.
CACHE_BYTES = 40 * 2**20
NEW_WORD_BATCH_BYTES = 2048

# The conventional pre-tokenization pattern for byte-level BPE. Rank files do not include one.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> "JsonTokenizer | RankTokenizer":
    """Load a tokenizer from a `.tiktoken` rank file, or otherwise a `tokenizers` JSON file."""
    content = Path(path).read_text(encoding="utf-8")
    return (
        RankTokenizer(content) if path.endswith(".tiktoken") else JsonTokenizer(content)
    )


class JsonTokenizer:
    """Tokenizer backed by the `tokenizers` package, with no special tokens or truncation."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._cache = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Yield the token IDs of each UTF-8 text, packed as `ID_TYPE`."""
        if not self._works_word_by_word:
            for text in texts:
                yield np.array(
                    self._encode(text.decode(errors="replace")).ids, ID_TYPE
                ).tobytes()
            return
        # Split and rejoin the texts in Arrow so that Python handles each distinct word only once.
        unvalidated_texts = pa.array(texts, pa.large_binary()).view(pa.large_string())
        word_lists = pc.ascii_split_whitespace(unvalidated_texts)
        words = word_lists.values.view(pa.large_binary()).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        ids_per_text = pa.ListArray.from_arrays(word_lists.offsets, ids_per_word)
        yield from pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points."""
        starts, ends = np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
        return starts, ends

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_word_by_word(self) -> bool:
        """Whether words encode independently: the model marks word ends and drops whitespace."""
        has_suffix = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        return (
            has_suffix
            and self._encode("a \t\n\x0b\x0c\ra\n").ids == 2 * self._encode("a").ids
        )

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, encoding any cache misses.

        A full cache stops accepting entries. Frequent words appear early, so it needs no eviction.
        """
        hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = chunk_by_size(
            misses.to_numpy(zero_copy_only=False), len, NEW_WORD_BATCH_BYTES
        )
        encoded = list(chain.from_iterable(map(self._encode_words, batches)))
        new_entries = pa.table([misses, encoded], schema=self._cache.schema)
        if self._cache.nbytes < CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode a batch of words in one call, which costs half as much as one call per word."""
        decoded_words = [word.decode(errors="replace") for word in words]
        encoding = self._encode(" ".join(decoded_words))
        word_starts = np.cumsum([0, *(len(word) + 1 for word in decoded_words)])
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        return [
            ids[start:end]
            for start, end in pairwise((ID_TYPE.itemsize * bounds).tolist())
        ]


class RankTokenizer:
    """Byte-level BPE tokenizer built from a rank table with `tiktoken`, with no special tokens."""

    def __init__(self, table: str) -> None:
        self._table = table

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Yield the token IDs of each UTF-8 text, packed as `ID_TYPE`."""
        for text in texts:
            yield self._encode(text.decode(errors="replace")).astype(ID_TYPE).tobytes()

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points.

        A token's span includes any code point that it only partially covers.
        """
        char_counts, starts_mid_char = self._token_shapes[:, self._encode(text)]
        ends = np.cumsum(char_counts)
        return ends - char_counts - starts_mid_char, ends

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(str.split, filter(None, self._table.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _token_shapes(self) -> np.ndarray:
        """Per token ID, how many code points start in it and whether it starts mid-character."""
        shapes = np.zeros((2, max(self._ranks.values()) + 1), np.int32)
        for token, rank in self._ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            shapes[:, rank] = is_continuation.count(False), any(is_continuation[:1])
        return shapes

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _merging_only(self) -> tiktoken.Encoding:
        return self._encoding(r"[\s\S]+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            pieces = map(
                self._merging_only.encode_ordinary, regex.findall(SPLIT_PATTERN, text)
            )
            return np.fromiter(chain.from_iterable(pieces), ID_TYPE)
