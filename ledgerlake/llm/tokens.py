"""Token ids of many texts, encoding each distinct word once.

The tokenizers in use split a text at white space, and where punctuation follows
a letter, before they merge characters, so a text's ids are the ids of its words,
end to end.  A worker keeps the ids of words it has met, up to a fixed number of words.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

MAX_CACHED_WORDS = 1_000_000
#: Longer words, in bytes, are encoded each time.
MAX_CACHED_LENGTH = 64

#: White space other than space and newline; texts with any are encoded whole.
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]

_LATIN = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-ʯ]+")
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: How byte-level vocabularies write the bytes of spaces and letters up to U+00FF.
_WRITTEN = {0x20: 0x120} | {b: 0x122 + b - 0x80 for b in range(0x80, 0xA1)} | {0xAD: 0x143}


def _letters(word: bytes) -> str | None:
    """A word of Latin letters after at most one space, in byte-level characters; None for others."""
    if word.isalpha():                          # ASCII only
        return word.decode()
    if word[:1] == b" " and word[1:].isalpha():
        return "Ġ" + word[1:].decode()
    return word.decode("latin-1").translate(_WRITTEN) if _LATIN.fullmatch(word.decode()) else None


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer encodes whole texts.

    A special token's string inside a text gives that token.  ``keeps_spaces`` says that
    white space has ids: a word then takes one space before it along."""

    def __init__(self, path: str, keeps_spaces: bool):
        self._tokenizer = Tokenizer.from_file(path)
        self._keeps_spaces = keeps_spaces
        self._bare: dict[str, bytes] = {}       # ids of words without white space
        self._cut: dict[bytes, bytes] = {}      # ids of words as ``_words`` cuts them
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Bytes that can follow white space and are neither white space nor the start of
        # a character that may be, nor of a special token.
        self._begins = np.ones(256, bool)
        self._begins[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._begins[[x.encode()[0] for x in special if x]] = False
        self._closes = np.zeros(256, bool)      # punctuation that no special token holds
        self._closes[[ord(c) for c in string.punctuation if c != "'" and not any(c in x for x in special)]] = True
        # The model alone can encode a word of letters if all that comes before it is to
        # write bytes as characters.
        self._by_model = (self._tokenizer.normalizer is None and not any(x.isalpha() for x in special)
                          and isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel))

    def encode(self, text: str) -> bytes:
        if self._keeps_spaces:
            return self.encode_all(pa.array([text]))[0].tobytes()
        if any(c in text for c in _OTHER_SPACE):
            return self._encode_each([text])[0]
        return b"".join(self._look_up(text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: empty) end to end, and where each text's ids end."""
        words, ends = self._words(texts.fill_null("").cast(pa.large_string()))
        words = words.dictionary_encode()
        found = self._look_up_cut(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        each = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, found)]) // 4,
                                             np.frombuffer(b"".join(found), "<i4"))
        ids = each.take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[ends]

    def _words(self, texts: pa.LargeStringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Words of all texts, and how many there are up to the end of each text.

        White space before a word splits off from what precedes it; a space stays with the
        word and a newline is a word.  Other white space, and runs of it, are not cut up."""
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        begins = np.append(self._begins[data], False)
        begins[ends] = False                    # a text's last white space has no word after it
        newline = data == ord("\n")
        cuts = np.zeros(len(data) + 1, bool)
        cuts[:-1] = (newline | (data == ord(" "))) & begins[1:]
        cuts[1:] |= newline & begins[1:]
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)     # À to ÿ but × and ÷
        cuts[1:-1] |= letter[:-1] & self._closes[data[1:]]
        cuts[ends] = True
        starts = np.flatnonzero(cuts)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        return words, np.searchsorted(starts, ends[1:])

    def _look_up_cut(self, words: list[bytes]) -> list[bytes]:
        new = [word for word in words if word not in self._cut]
        if len(self._cut) + len(new) > MAX_CACHED_WORDS:
            self._cut.clear()
            new = words
        ids, others, model = {}, [], self._tokenizer.model
        for word in new:
            if self._by_model and (letters := _letters(word)):
                ids[word] = array("I", [token.id for token in model.tokenize(letters)]).tobytes()
            else:
                others.append(word)
        ids.update(zip(others, self._encode_each([word.decode() for word in others])))
        found = [ids[word] if word in ids else self._cut[word] for word in words]
        self._cut.update((word, x) for word, x in ids.items() if len(word) <= MAX_CACHED_LENGTH)
        return found

    def _look_up(self, words: list[str]) -> list[bytes]:
        ids = self._bare
        new = set(words).difference(ids)
        if new:
            if len(ids) + len(new) > MAX_CACHED_WORDS:
                ids.clear()
                new = set(words)
            ids.update(zip(new, self._encode_each(list(new))))
        return [ids[word] for word in words]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]


@functools.lru_cache(maxsize=2)
def encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """One encoder per worker process, so its cache outlives a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark runs the tasks side by side
    return WordEncoder(path, keeps_spaces)
