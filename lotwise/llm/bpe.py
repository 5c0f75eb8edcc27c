"""Byte-level BPE using dynamic programming over prefixes (based on Berglund and van der Merwe, NCMA 2023).

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to itself. Each byte prefix
therefore has exactly one valid last token: the one that ends there and forms a valid pair with the last token of
the remaining prefix. A table of last tokens, one entry per byte, represents the encodings of all prefixes.
Appending only extends the table, and after an edit it is recomputed only until it converges with the old table.
"""

from __future__ import annotations

import base64
import math
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cache, cached_property, lru_cache
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
import regex

# The split pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters after a match that can affect it. The pattern has no lookbehind.
SPLIT_LOOKAHEAD = 2

# Letters and numbers that are newer than tiktoken's Unicode tables. tiktoken splits them as symbols.
_NEW_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_NEW_NUMBERS = "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"

NO_TOKEN = -1
ID_BYTES = array("i").itemsize

_SPLIT = regex.compile(SPLIT_PATTERN)
# The first range is a fast path that skips Latin, Greek and Cyrillic text with one comparison per character.
_NEW_CHARACTER = re.compile(f"[\u0530-\U0010ffff](?<=[{_NEW_LETTERS}{_NEW_NUMBERS}])")
_REMEMBERED_PIECES = 200_000
_REMEMBERED_PAIRS = 1 << 18
_LONGEST_REMEMBERED = 48


def pre_tokenize(text: str) -> list[str]:
    """Split text into pre-tokens, which are encoded independently. Concatenating them reproduces the input."""
    if text.isascii() or not _NEW_CHARACTER.search(text):
        return _SPLIT.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in _SPLIT.finditer(_NEW_CHARACTER.sub("#", text))
    ]


class _GenerationalCache(dict):
    """Two-generation cache that bounds memory usage by retaining only short, recently used pre-tokens."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute, self._older = compute, {}

    def __missing__(self, piece: str) -> bytes:
        result = self._older.pop(piece, None) or self._compute(piece)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED_PIECES:
                self._older = self.copy()
                self.clear()
            self[piece] = result
        return result


class Encoder:
    """BPE encoder backed by a ``.tiktoken`` rank file, with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._longest, self._ids = max(map(len, self.ranks)), max(self.tokens) + 1
        self._matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self._matcher.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._merges = cache(self._merges)
        self._piece_ids = _GenerationalCache(self._packed_ids).__getitem__

    def encode(self, text: str) -> array:
        return array("i", b"".join(map(self._piece_ids, pre_tokenize(text))))

    def count(self, pieces: Iterable[str]) -> int:
        return sum(map(len, map(self._piece_ids, pieces))) // ID_BYTES

    @cached_property
    def spellings(self) -> pa.Array:
        """Token bytes indexed by token ID. Unused IDs map to empty bytes."""
        return pa.array(
            [self.tokens.get(rank, b"") for rank in range(self._ids + 1)], pa.binary()
        )

    def extend(
        self, table: list[int], data: bytes, end: int | None = None
    ) -> list[int]:
        """Extend the prefix table for ``data`` in place up to ``end``. Entry i is the last token of ``data[:i]``."""
        size = len(table)
        pair_cache = self._pairs
        vocab_size = self._ids
        start = size - self._longest if size > self._longest else 0
        for match_end, (token, length) in self._matcher.iter(
            data[start:end].decode("latin-1")
        ):
            if start + match_end + 1 == size:
                prev_token = table[size - length]
                is_valid = pair_cache.get(prev_token * vocab_size + token)
                if is_valid or (
                    is_valid is None and self._learn_pair(prev_token, token)
                ):
                    table.append(token)
                    size += 1
        return table

    def edit(
        self, table: list[int], new_data: bytes, start: int, insert_len: int
    ) -> list[int]:
        """Return the table for ``new_data``, reusing ``table`` from before ``insert_len`` bytes were spliced in at ``start``."""
        shift = len(table) - 1 - len(new_data)
        new_table = table[: start + 1]
        for end in range(
            start + insert_len + self._longest, len(new_data), self._longest
        ):
            # An entry depends only on the preceding bytes and entries within the maximum token length.
            old_end = end + shift + 1
            if (
                self.extend(new_table, new_data, end)[-self._longest :]
                == table[old_end - self._longest : old_end]
            ):
                return new_table + table[old_end:]
        return self.extend(new_table, new_data)

    def piece_table(
        self, piece: bytes, old_piece: bytes = b"", old_table: Iterable[int] = ()
    ) -> list[int]:
        """Return one table entry per byte of a pre-token, reusing any prefix or suffix shared with ``old_piece``."""
        if min(len(piece), len(old_piece)) > self._longest:
            prefix_len = len(commonprefix([piece, old_piece]))
            suffix_len = len(
                commonprefix([piece[prefix_len:][::-1], old_piece[prefix_len:][::-1]])
            )
            return self.edit(
                [NO_TOKEN, *old_table],
                piece,
                prefix_len,
                len(piece) - prefix_len - suffix_len,
            )[1:]
        *entries, last_token = self.extend([NO_TOKEN], piece)[1:]
        return [*entries, self.ranks.get(piece, last_token)]

    def read_ids(self, table: list[int], end: int | None = None) -> list[int]:
        """Backtrack through the table to get the token IDs for the first ``end`` bytes (all bytes by default)."""
        ids = []
        tokens = self.tokens
        pos = len(table) - 1 if end is None else end
        while pos:
            ids.append(table[pos])
            pos -= len(tokens[table[pos]])
        return ids[::-1]

    def _packed_ids(self, piece: str) -> bytes:
        """Encode a pre-token as packed integer IDs. As in tiktoken, a pre-token in the vocabulary is not split."""
        data = piece.encode()
        ids = (
            [self.ranks[data]]
            if data in self.ranks
            else self.read_ids(self.extend([NO_TOKEN], data))
        )
        return array("i", ids).tobytes()

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._pairs) >= _REMEMBERED_PAIRS:
            self._pairs.clear()
        is_valid = self._pairs[left * self._ids + right] = self._may_follow(left, right)
        return is_valid

    def _may_follow(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        right_states = self._merges(right)
        if left == NO_TOKEN or not right_states:
            return bool(right_states)
        left_states = iter(self._merges(left))
        right_states = iter(right_states)
        (left_rank, _, tail), (right_rank, head, _) = next(left_states), next(
            right_states
        )
        while True:
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, tail = next(left_states)
            else:
                right_rank, head, _ = next(right_states)

    def _merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each step of merging single bytes into ``token``.

        Return an empty list if the token is unreachable by merging.
        """
        parts = [bytes([byte]) for byte in self.tokens[token]]
        states = []
        while len(parts) > 1:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if rank == math.inf:
                return []
            states.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [self.tokens[rank]]
        return [*states, (math.inf, parts[0], parts[0])]


@lru_cache(maxsize=2)
def encoder_for(rank_file: bytes) -> Encoder:
    """Return a per-process encoder so that all tasks on a worker share its caches."""
    return Encoder(rank_file)
