"""Exact token ids of whole texts, encoding every distinct word only once.

A byte-level BPE tokenizer first splits a text by a fixed pattern and then merges bytes
inside each part. A space that follows or precedes a character other than white space
always starts a part, so a text may be cut there without changing a single id; so may a word be
cut from the marks or the single line break behind it. Natural text repeats its words, so encoding each
distinct one of a batch once saves most of the work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emporia.llm.frames import runs

# A space with white space (or the end of the text) on both sides: cutting there could change ids.
UNSAFE_SPACE = r"[\pZ\s\v\x{85}] ([\pZ\s\v\x{85}]|$)"

LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
#: ASCII marks but the apostrophe, which may start a part such as 's.
MARKS = r"[!-&(-/:-@\[-`{-~]+"
#: Latin words, each with or without marks behind it, and single line breaks between them: all borders are sure.
WORDS_AND_MARKS = rf"^ ?{LETTERS}({MARKS})?(\n{LETTERS}({MARKS})?)*$"
#: One part of the split pattern, which needs no more splitting.
ONE_PART = rf"^( ?{LETTERS}|{MARKS}|\n)$"

#: Stands behind each of the words that are encoded together; no word holds it.
BORDER = "\x1f"


def byte_characters() -> np.ndarray:
    """The character by which a byte-level vocabulary writes each byte: printable ones stay, others follow from 256."""
    stay = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = np.arange(256, dtype="<u4")
    moved = np.setdiff1d(out, stay)
    out[moved] = 256 + np.arange(len(moved))
    return out


BYTE_CHARACTERS = byte_characters()


def as_characters(text: str) -> str:
    return BYTE_CHARACTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")


class TextEncoder:
    """Ids as ``tokenizers`` gives them for whole texts, without added special tokens.

    Tokenizers of another kind, texts that contain the string of a special token and texts
    with unusual runs of white space go through the tokenizer whole."""

    _loaded: dict[str, TextEncoder] = {}

    def __init__(self, path: str, remember: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        before = spec.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        border = as_characters(BORDER)
        # The border must be a token that merges with no other.
        self.can_cut = (spec.get("normalizer") is None and spec["model"]["type"] == "BPE"
                        and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space")
                        and [t for t in spec["model"]["vocab"] if border in t] == [border])
        if self.can_cut:
            # Every word comes only once, so the tokenizers' own memory of words would just cost time.
            self.tokenizer.model._resize_cache(0)
            #: For many single parts in one text, already written in the vocabulary's characters.
            self.of_parts = Tokenizer(self.tokenizer.model)
            self.of_parts.pre_tokenizer = pre_tokenizers.Split(border, "merged_with_previous")
            self.border_id = self.tokenizer.token_to_id(border)
        self.remember = remember
        #: Words seen lately, the newest last, and where each one's ids start and end in ``known_ids``.
        self.known = pa.array([], pa.string())
        self.known_ids, self.starts, self.ends = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    @classmethod
    def of(cls, path: str) -> TextEncoder:
        """One encoder per Python worker and file, so that known words serve later tasks too."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _matches(self, texts: pa.Array, pattern: str) -> np.ndarray:
        """Which texts match, of those that may be cut."""
        if not self.can_cut:
            return np.zeros(len(texts), bool)
        found = pc.match_substring_regex(texts, pattern)
        for mark in self.special:
            found = pc.and_not(found, pc.match_substring(texts, mark))
        return found.to_numpy(zero_copy_only=False)

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of single parts, with a border behind each, and where each part's ids start and end."""
        together = pc.binary_join(pa.ListArray.from_arrays(
            pa.array([*range(0, len(parts), 200), len(parts)], pa.int32()), parts), BORDER).to_pylist()
        found = self.of_parts.encode_batch_fast([as_characters(t + BORDER) for t in together], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])
        ends = np.flatnonzero(ids == self.border_id)
        return ids, np.concatenate([[0], ends + 1])[:-1], ends

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`_encode_parts`, for texts of any kind."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for a in range(0, len(texts), 20_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[a:a + 20_000], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            sizes += map(len, found)
        ends = np.cumsum(np.array(sizes, np.int64))
        return np.concatenate(ids), ends - np.array(sizes, np.int64), ends

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of all distinct ``words``, and where each word's start and how many they are."""
        at = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        fresh = words.take(pa.array(new))
        short = pc.less_equal(pc.binary_length(fresh), 40).to_numpy(zero_copy_only=False)
        single = short & self._matches(fresh, ONE_PART)
        # Single parts first, long texts last: those are not remembered.
        order = np.argsort(2 - short.astype(int) - single, kind="stable")
        fresh, n = fresh.take(pa.array(order)), int(single.sum())
        at[new[order]] = len(self.known) + np.arange(len(new))
        ids, starts, ends = self.known_ids, self.starts, self.ends
        for more, first, last in ([self._encode_parts(fresh[:n])] if n else []) + [self._encode_texts(fresh[n:].to_pylist())]:
            starts, ends = np.concatenate([starts, first + len(ids)]), np.concatenate([ends, last + len(ids)])
            ids = np.concatenate([ids, more])
        self._remember(pa.concat_arrays([self.known, fresh[:int(short.sum())]]), ids, starts, ends)
        return ids, starts[at], (ends - starts)[at]

    def _remember(self, words: pa.Array, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Keep these words; when they are too many, only the newer half of what may be kept."""
        first = len(words) - self.remember // 2 if len(words) > self.remember else 0
        self.known, starts, ends = words[first:], starts[first:len(words)], ends[first:len(words)]
        if len(starts):
            self.known_ids = ids[starts[0]:ends[-1]].copy()
            self.starts, self.ends = starts - starts[0], ends - starts[0]

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct pieces of text, and where each piece's start and how many they are."""
        plain = self._matches(pieces, WORDS_AND_MARKS)
        order = np.argsort(~plain, kind="stable")
        marked = pc.replace_substring_regex(pieces.filter(pa.array(plain)), rf"({MARKS}|\n)", BORDER + r"\1")
        parts = pc.split_pattern(pc.replace_substring(marked, "\n", "\n" + BORDER), BORDER)
        words = pa.concat_arrays([parts.flatten(), pieces.filter(pa.array(~plain))]).dictionary_encode()
        ids, starts, sizes = self._words(words.dictionary)
        number = words.indices.to_numpy()
        first = np.concatenate([[0], np.cumsum(np.concatenate([pc.list_value_length(parts).to_numpy(), np.ones((~plain).sum(), np.int64)]))])
        done = np.concatenate([[0], np.cumsum(sizes[number])])[first]
        piece_starts, piece_sizes = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        piece_starts[order], piece_sizes[order] = done[:-1], np.diff(done)
        return runs(ids, starts[number], sizes[number]), piece_starts, piece_sizes

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pieces of every text as numbers of distinct pieces; where each text starts; the pieces' ids."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        if self.can_cut:
            whole = pc.match_substring_regex(texts, UNSAFE_SPACE)
            for mark in self.special:
                whole = pc.or_(whole, pc.match_substring(texts, mark))
        else:
            whole = pa.array(np.ones(len(texts), dtype=bool))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = parts.offsets.to_numpy()[:-1].astype(np.int64)
        at = np.append(first, parts.offsets[-1].as_py()) - (first[0] if len(first) else 0)
        flat = parts.flatten().dictionary_encode()
        number = flat.indices.to_numpy().astype(np.int64)
        heads = pc.if_else(whole, texts, pc.list_element(parts, 0)).dictionary_encode()
        number[at[:-1]] = heads.indices.to_numpy() + len(flat.dictionary)
        spaced = pc.binary_join_element_wise(" ", flat.dictionary, "")
        return number, at, self._pieces(pa.concat_arrays([spaced, heads.dictionary]))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text."""
        if not len(texts):
            return np.zeros(0, np.int64)
        number, at, (_, _, sizes) = self._cut(texts)
        return np.diff(np.concatenate([[0], np.cumsum(sizes[number])])[at])

    def ids(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text followed by ``end``, and the number of ids of every text."""
        parts = [(ids, lengths) for _, ids, lengths in self.ids_in_parts(texts, end)]
        return (np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint32)]),
                np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)]))

    def ids_in_parts(self, texts: pa.Array, end: int, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """As :meth:`ids`, for some texts at a time with the first one's number: about ``limit`` ids, whole texts.

        Distinct words are still encoded once for all texts, so many texts may come in while few ids are held."""
        if not len(texts):
            return
        number, at, (flat, starts, sizes) = self._cut(texts)
        flat, starts, sizes = np.append(flat, np.uint32(end)), np.append(starts, len(flat)), np.append(sizes, 1)
        number = np.insert(number, at[1:], len(sizes) - 1)
        at = at + np.arange(len(at))
        done = np.concatenate([[0], np.cumsum(sizes[number])])[at]
        cuts = np.unique(np.concatenate([[0], np.searchsorted(done, np.arange(limit, done[-1], limit)), [len(texts)]]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            some = number[at[a]:at[b]]
            yield a, runs(flat, starts[some], sizes[some]), np.diff(done[a:b + 1])
