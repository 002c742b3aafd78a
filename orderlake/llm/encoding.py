"""Whole-text encoding with a public tokenizer, fast enough for large tables.

Byte-level tokenizers never join characters across a space before a word, so a text's ids are
those of its words in a row. Pieces repeat, so each worker remembers theirs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# A byte-level tokenizer always starts anew where one of these pieces ends: a word before a full stop,
# comma or white space, a run without white space, each with one space before it, or the white space between.
# Unlike Python's, its white space leaves out the separators \x1c to \x1f.
BLANK, SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECES = re.compile(rf" ?[^\W\d_]++(?=[.,\s])| ?{SOLID}++|{BLANK}+(?!{SOLID})|{BLANK}+")
TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters of pieces that a worker remembers before it starts afresh.
REMEMBERED = 10_000_000
# Characters of texts whose new pieces are encoded together.
TOGETHER = 1_000_000


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the 50k byte-level one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Ids and character spans of whole texts, equal to those of the tokenizer itself."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        before = settings.get("pre_tokenizer") or {}
        added = settings.get("added_tokens", [])
        self.added = re.compile("|".join(re.escape(t["content"]) for t in added))
        # An added token without conditions keeps the pieces apart when they are encoded together.
        apart = [t for t in added if not (t.get("lstrip") or t.get("rstrip") or t.get("single_word"))]
        self.apart = apart[0] if apart else None
        self.by_piece = (
            bool(apart)
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not settings.get("normalizer")
            and not settings.get("post_processor")
        )
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token is written with one character per byte.
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.known_characters = 0

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces, which are encoded together."""
        self.known_characters += sum(map(len, pieces))
        # Runs that begin with a space are told apart by it, all others need a token between them.
        runs = [p for p in pieces if p[0] == " " and not p[-1].isspace()]
        together = "".join(runs)
        if self.added.search(together):
            runs, together = [], ""
        ids = np.frombuffer(self._whole(together), "<u4")
        ends = np.cumsum(self.token_bytes[ids])
        starts = np.searchsorted(ends, np.flatnonzero(np.frombuffer(together.encode(), np.uint8) == ord(" ")), "right").tolist()
        self._remember(runs, ids, starts, [*starts[1:], len(ids)])
        others = list(set(pieces).difference(runs))
        ids = np.frombuffer(self._whole(self.apart["content"].join(others)), "<u4")
        ends = [*np.flatnonzero(ids == self.apart["id"]).tolist(), len(ids)]
        self._remember(others, ids, [0, *[end + 1 for end in ends]], ends)

    def _remember(self, pieces: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        self.known.update(zip(pieces, [data[4 * a : 4 * b] for a, b in zip(starts, ends)]))

    def _whole(self, text: str) -> bytes:
        # A batch of one: only batches can leave out the offsets.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _has_pieces(self, text: str) -> bool:
        return self.by_piece and not self.added.search(text)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return self._ids_of([text])[0]

    def all_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text. Faster than one by one, as new pieces of many texts are encoded together."""
        group, characters = [], 0
        for text in texts:
            group.append(text)
            characters += len(text)
            if characters >= TOGETHER:
                yield from self._ids_of(group)
                group, characters = [], 0
        yield from self._ids_of(group)

    def _ids_of(self, texts: list[str]) -> list[bytes]:
        if self.known_characters > REMEMBERED:
            self.known, self.known_characters = {}, 0
        out, gaps, new = [], [], set()
        for text in texts:
            if not self._has_pieces(text):
                out.append([self._whole(text)])
                continue
            pieces = PIECES.findall(text)
            found = list(map(self.known.get, pieces))
            at = -1
            for _ in range(found.count(None)):
                at = found.index(None, at + 1)
                gaps.append((found, at, pieces[at]))
                new.add(pieces[at])
            out.append(found)
        if new:
            self._learn(list(new))
            for found, at, piece in gaps:
                found[at] = self.known[piece]
        return list(map(b"".join, out))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token; a character cut by tokens belongs to each of them."""
        if not self._has_pieces(text):
            offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
            return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)
        lengths = self.token_bytes[np.frombuffer(self.ids(text), "<u4")]
        ends = np.cumsum(lengths)
        starts_character = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        character = np.cumsum(starts_character) - 1
        return character[ends - lengths], character[ends - 1] + 1


@cache
def encoder(definition: str) -> Encoder:
    """This process's encoder of a tokenizer definition."""
    return Encoder(definition)
