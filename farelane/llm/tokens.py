"""Token ids of whole texts from a tokenizers file, encoding each distinct word once.

A tokenizer's pre-tokens never cross from one word to the next, so a text's
ids are the ids of its space-separated words in order. Each worker keeps the
ids of the words it has met; new words go to the library together. Texts with
white space that would make a pre-token span words go to the library whole.
Ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 250_000
#: Words that go to the library in one string, parted by a special token.
GROUP = 256


#: A word of letters that normalisation leaves alone and that have one lower-case letter each, and signs behind it.
_EUROPEAN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e]+)([!-/:-@\\[-`{-~]*)").fullmatch
#: White space that a byte-level pre-token would span, in texts with a space before each line.
_EMPTY_LINES = "(^| )\n \n( |$)"
#: Endings of signs that are remembered.
MAX_ENDINGS = 10_000
#: Byte-level tokenizers write the bytes that are not printable Latin-1 as the signs from U+0100 on, in order.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SIGNS = "".join(chr(0x100 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))


def _string(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


class WordEncoder:
    """Ids of words as little-endian unsigned 32-bit bytes, remembered up to a bounded number.

    For tokenizers that drop white space (`spaces` false) words are encoded as
    they are; for byte-level ones that keep it, with the space before them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        state = json.loads(self.library.to_str())
        special = next((t for t in state["added_tokens"] if t["special"] and not t["normalized"]), None)
        kind = state["pre_tokenizer"] or {}
        self.spaces = kind == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} and not state["normalizer"]
        removes = [x for x in kind.get("pretokenizers", []) if x["type"] == "Split" and x["behavior"] == "Removed" and x["invert"]]
        self.by_word = bool(special) and not state["post_processor"] and (self.spaces or bool(removes))
        self.mark, self.mark_id = (special["content"], special["id"]) if special else ("", -1)
        self.marks = [t["content"] for t in state["added_tokens"]]
        self.any_mark = "|".join(map(re.escape, self.marks))
        self.tokenize = self.library.model.tokenize
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.library.get_vocab_size())]
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        #: Signs between a letter and white space are a pre-token of their own.
        self.endings: dict[str, bytes] = {"": b""}

    def words(self, text: str) -> list[str] | None:
        """Parts of a text that can be encoded on their own, or None if the text must stay whole."""
        if not self.by_word or any(mark in text for mark in self.marks):
            return None
        if not self.spaces:
            return text.replace("\n", " ").split(" ")
        text = ("\n" + text).replace("\n", " \n")
        return None if " \n \n " in text or text.endswith(" \n \n") else text[1:].split(" ")

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """`words` of a whole column: each text's parts, and whether it must stay whole (its parts then don't count)."""
        if self.spaces:
            texts = pc.binary_join_element_wise(_string("\n"), pc.replace_substring(texts, "\n", " \n"), _string(""))
            whole = pc.or_(pc.match_substring_regex(texts, self.any_mark), pc.match_substring_regex(texts, _EMPTY_LINES))
        else:
            whole = pc.match_substring_regex(texts, self.any_mark)
            texts = pc.replace_substring(texts, "\n", " ")
        return pc.split_pattern(pc.if_else(whole, _string(""), texts), " "), whole

    def alone(self, word: str) -> bool:
        """Whether a word's ids don't depend on its neighbours."""
        if not self.spaces or word == "\n":
            return True
        bare = word.removeprefix("\n")
        return bool(bare) and not bare[0].isspace() and not bare[-1].isspace()

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of European letters: one pre-token, straight to the tokenizer's model."""
        signs = charmap_decode((" " + word if self.spaces else word.lower()).encode(), "strict", _BYTE_SIGNS)[0]
        return b"".join([self.id_bytes[t.id] for t in self.tokenize(signs)])

    def _ending(self, signs: str) -> bytes:
        if signs not in self.endings:
            if len(self.endings) > MAX_ENDINGS:
                self.endings = {"": b""}
            self.endings[signs] = self.whole("a" + signs)[len(self.whole("a")) :]
        return self.endings[signs]

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of these words; None for a word that can't be encoded alone."""
        plain, texts = [], []
        for word in words:
            if split := _EUROPEAN(word):
                letters, signs = split.groups()
                if signs:
                    self.known[word] = (self.known.get(letters) or self._letters(letters)) + self._ending(signs)
                else:
                    self.known[word] = self._letters(letters)
            elif self.alone(word):
                plain.append(word)
                texts.append(" " + word if self.spaces and word[:1] != "\n" else word)
            else:
                self.known[word] = None
        groups = [self.mark.join(texts[i : i + GROUP]) for i in range(0, len(texts), GROUP)]
        names = iter(plain)
        for group in self.library.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(group.ids, "<u4")
            data, begin = ids.tobytes(), 0
            for end in [*(np.flatnonzero(ids == self.mark_id) * 4).tolist(), len(data)]:
                self.known[next(names)] = data[begin:end]
                begin = end + 4

    def sizes(self, words: list[str]) -> list[int | None]:
        """How many ids each word has; None for a word that can't be encoded alone."""
        self.known, self.older = {}, {}
        self.learn(words)
        ids = [self.known[word] for word in words]
        return [None if x is None else len(x) // 4 for x in ids]

    def forget(self) -> None:
        """Give up the memory of the words met so far; worker processes outlive their tasks."""
        self.known, self.older = {}, {}

    def _ids(self, words: list[str]) -> list[bytes | None]:
        """The ids of distinct words, remembered or new."""
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        new = [word for word in words if word not in self.known]
        if self.older:
            self.known.update((word, self.older[word]) for word in new if word in self.older)
            new = [word for word in new if word not in self.older]
        self.learn(new)
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str] | pa.Array) -> Iterator[bytes]:
        """Each text's ids, in order. The words of all texts are looked up and put together at once."""
        texts = pa.array(texts, pa.large_string())
        if not self.by_word:
            yield from map(self.whole, texts.to_pylist())
            return
        split, whole = self.split(texts)
        words = split.values.dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = split.offsets.to_numpy()
        unknown = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])[ends]
        whole = whole.to_numpy(zero_copy_only=False) | (np.diff(unknown) > 0)
        places = np.frombuffer(ids.buffers()[1], np.int64)[ends]
        data = memoryview(ids.buffers()[2] or b"")
        for i, (begin, end) in enumerate(pairwise(places.tolist())):
            yield self.whole(texts[i].as_py()) if whole[i] else bytes(data[begin + 4 * self.spaces : end])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file."""
    return WordEncoder(path)
