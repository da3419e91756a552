"""Batch-encode texts to token ids using a ``tokenizers`` definition."""

import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundmill.errors import MissingInputError
from fundmill.llm.words import lengths_to_offsets
from fundmill.llm.workers import to_python_strings, chunk_by_size

REMEMBERED_WORDS = 600_000
_MAX_WORD_CHUNKS = 256

# Encodes differently word by word if the tokenizer preserves case or whitespace, or merges punctuation into words.
_PROBE_TEXT = "  The QUICK tokenizer's  e.g., words.\nÜber-größe, naïve.\t12,345.6 end.) <|endoftext|> 漢字, a.b,c... x"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer definition from a file on the submitting machine, by default in ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name
    if not path.is_file():
        raise MissingInputError(
            f"There is no tokenizer at {path}. Name its folder, or set TOKENIZER_DIR."
        )
    return path.read_text(encoding="utf-8")


class _WordIdCache:
    """Lazily populated cache from UTF-8 words to their token ids, packed as little-endian bytes.

    Entries are stored in an Arrow table because Python objects would use several times as much memory.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.encode = tokenizer.encode
        self.split_plain = tokenizer.model.tokenize
        self.remembered = self._encoded(pa.array([], pa.large_binary()))

    def __len__(self) -> int:
        return len(self.remembered)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. The words must be distinct."""
        entries = self.remembered.filter(pc.is_in(self.remembered["word"], words))
        if len(entries) < len(words):
            new_entries = self._encoded(
                words.filter(
                    pc.invert(pc.is_in(words, entries["word"].combine_chunks()))
                )
            )
            self._remember(new_entries)
            entries = pa.concat_tables([entries, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(words, entries["word"].combine_chunks()))
        )

    def _remember(self, new_entries: pa.Table) -> None:
        # When the cache is full, evict the most recently added entries, as they tend to be the rarest words.
        retained = (
            self.remembered[: len(self) * 7 // 8]
            if len(self) >= REMEMBERED_WORDS
            else self.remembered
        )
        self.remembered = pa.concat_tables([retained, new_entries])[:REMEMBERED_WORDS]
        if self.remembered["word"].num_chunks > _MAX_WORD_CHUNKS:
            self.remembered = self.remembered.combine_chunks()

    def _encoded(self, words: pa.Array) -> pa.Table:
        ids = list(map(self._ids, words.to_numpy(zero_copy_only=False)))
        return pa.table({"word": words, "ids": pa.array(ids, pa.large_binary())})

    def _ids(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = [token.id for token in self.split_plain(word.lower().decode())]
        else:
            ids = self.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        return pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that lower-cases and encodes each word independently is called once per distinct word,
    which is several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_ids = _WordIdCache(self.tokenizer)
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        self.is_word_local = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets between texts. Nulls are treated as empty.

        Texts are processed in chunks because the intermediate arrays are many times larger than the input.
        """
        non_null_texts = texts.cast(pa.large_string()).fill_null("")
        encode = self._by_word if self.is_word_local else self._whole
        results = [
            encode(non_null_texts[chunk])
            for chunk in chunk_by_size(pc.binary_length(non_null_texts).to_numpy())
        ]
        pa.default_memory_pool().release_unused()
        lengths = np.concatenate([np.diff(offsets) for _, offsets in results])
        return np.concatenate([ids for ids, _ in results]), lengths_to_offsets(lengths)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in to_python_strings(texts)
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        words = word_lists.values.dictionary_encode()
        encoded = self.word_ids(words.dictionary.cast(pa.large_binary()))
        offsets, data = _get_arrow_buffers(encoded.take(words.indices))
        return data.view("<u4"), offsets[word_lists.offsets.to_numpy()] // 4


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, so that the worker's tasks share one word cache."""
    return Encoder(definition)


def _get_arrow_buffers(values: pa.Array) -> Sequence[np.ndarray]:
    """Return the zero-based offsets and data bytes of a ``large_string`` or ``large_binary`` array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following full stop or comma, so there are fewer distinct words."""
    offsets, data = _get_arrow_buffers(texts)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_chars = data[positions - 1] | 0x20
    positions = positions[(prev_chars >= ord("a")) & (prev_chars <= ord("z"))]
    new_offsets = offsets + np.searchsorted(positions, offsets)
    new_data = np.insert(data, positions, ord(" "))
    return pa.Array.from_buffers(
        pa.large_string(),
        len(texts),
        [None, pa.py_buffer(new_offsets), pa.py_buffer(new_data)],
    )
