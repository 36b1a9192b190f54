"""Encoding text with a SentencePiece vocabulary as a stream, and decoding it.

The encoder walks over a text once, like a Viterbi decoder: each position keeps
the last piece of the best path up to it, which points back to where it begins. No
piece is longer than the longest in the vocabulary, so only the positions of
that window can still be continued. Once the paths from all of them run through
one boundary, nothing to come can change what lies before it; those ids are
committed and forgotten. Memory is bounded for texts of any length.

In a merge-based (BPE) vocabulary the best path is the one in which no merge
crosses two neighbouring pieces. That is a property of each neighbouring pair, so
it is checked pair by pair, and the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from trialspark.llm.common import map_rows

SPACE = "▁"
#: Words, and pairs of neighbouring pieces, that a process remembers: some 50 MB each.
REMEMBERED, REMEMBERED_PAIRS = 250_000, 400_000
#: Positions between two looks for a boundary that all paths share.
STRIDE = 64


class PieceEncoder:
    """Encodes and decodes with the vocabulary in ``model`` (a serialized model file)."""

    def __init__(self, model: bytes) -> None:
        self.library = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        self.names = [p.id_to_piece(i) for i in ids]
        byte_of = {i: int(self.names[i][3:-1], 16) for i in ids if p.is_byte(i)}
        self.bytes = {b: i for i, b in byte_of.items()}
        self.unknown = p.unk_id()
        special = {*byte_of, self.unknown, *(i for i in ids if p.is_control(i))}
        self.rank = {self.names[i]: -p.get_score(i) for i in ids if i not in special}
        self.characters = {c for piece in self.rank for c in piece}
        # Characters that only occur inside pieces get ids of their own past the vocabulary.
        self.strings = [*self.names, *sorted(self.characters - self.rank.keys())]
        self.partial = {*range(len(self.names), len(self.strings))}
        self.lengths = list(map(len, self.strings))
        self.start, self.many = len(self.strings), len(self.strings) + 1
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(self.strings):
            if i not in special:
                self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.longest = max(map(len, self.rank), default=1)
        # How each id shows in a text; a byte stands as a lone surrogate until its neighbours are known.
        self.shown = [
            chr(0xDC00 + byte_of[i]) if i in byte_of else "" if i in special else self.names[i].replace(SPACE, " ") for i in ids
        ]
        self.escaped = re.compile("[\udc00-\udcff]+")
        # Where no piece holds a space after another character, all paths meet before each word.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.rank)
        self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else ".+", re.DOTALL)
        self.words: dict[str, tuple[int, ...]] = {}
        self.known_pairs: dict[int, bool] = {}
        self.history: dict[str, tuple | None] = {}

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """How a piece grows out of characters, as seen from its left and its right end.

        Merges run best rank first and leftmost among equals. Each entry is the
        part at that end and the worst rank on the way to the merge that replaces
        it. None if the merges of these characters don't lead to this piece.
        """
        parts, rank = list(piece), self.rank
        first, last = [[parts[0], -1.0]], [[parts[-1], -1.0]]
        while len(parts) > 1:
            ranks = [rank.get(a + b, 1e18) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1e18:
                return None
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            first[-1][1], last[-1][1] = max(first[-1][1], best), max(last[-1][1], best)
            if k == 0:
                first.append([parts[0], -1.0])
            if k == len(parts) - 1:
                last.append([parts[-1], -1.0])
        first[-1][1] = last[-1][1] = 1e18
        return [tuple(x) for x in first], [tuple(x) for x in last]

    def stay_apart(self, left: str | None, right: str) -> bool:
        """Whether no merge crosses the border between two neighbouring pieces.

        Follows the parts that meet at the border while both pieces grow. They
        merge if their rank is better than what either needs to grow further.
        """
        history, rank = self.history, self.rank
        if right not in history:
            history[right] = self.edges(right)
        if history[right] is None or left is None:
            return history[right] is not None
        if left not in history:
            history[left] = self.edges(left)
        ends, begins = history[left][1], history[right][0]
        i = j = 0
        while True:
            (a, grows_a), (b, grows_b) = ends[i], begins[j]
            joined = rank.get(a + b)
            if joined is not None and joined < grows_a and joined <= grows_b:
                return False
            if grows_a <= grows_b:
                i += 1
            else:
                j += 1
            if i == len(ends) or j == len(begins):
                return True

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in order, each group as soon as it is certain.

        All characters of ``text`` must occur in the vocabulary.
        """
        size, done, look = len(text), 0, STRIDE
        last = {0: self.start}  # the piece that ends here on the best path
        known, many, lengths = self.known_pairs, self.many, self.lengths
        for at, piece in self.matches.iter(text):
            if at >= look:  # everything up to ``at`` is settled; later pieces can begin in the window before it
                shared = self.meeting(last, {*range(max(done, at + 1 - self.longest), at + 1)})
                if shared > done:
                    yield self.path(last, done, shared)
                    for k in range(done, shared):
                        del last[k]
                    done = shared
                look = at + STRIDE
            end = at + 1
            if end in last:  # one path at most reaches a position without a merge across its borders
                continue
            pair = last[end - lengths[piece]] * many + piece
            apart = known.get(pair)
            if apart is None:
                apart = self.check(pair)
            if apart:
                last[end] = piece
        yield self.path(last, done, size)

    def meeting(self, last: dict[int, int], alive: set[int]) -> int:
        """The latest boundary that the best paths to all of ``alive`` share."""
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - self.lengths[last[latest]])
        return alive.pop()

    def path(self, last: dict[int, int], begin: int, end: int) -> list[int]:
        """The pieces on the best path from ``begin`` to ``end``."""
        found = []
        while end > begin:
            found.append(last[end])
            end -= self.lengths[last[end]]
        return found[::-1]

    def check(self, pair: int) -> bool:
        """Look up ``stay_apart`` for two neighbours and remember the answer."""
        left, right = divmod(pair, self.many)
        if len(self.known_pairs) >= REMEMBERED_PAIRS:
            self.known_pairs.clear()
        apart = self.stay_apart(None if left == self.start else self.strings[left], self.strings[right])
        self.known_pairs[pair] = apart
        return apart

    def unit_ids(self, unit: str) -> tuple[int, ...]:
        """Ids of one unit. Characters that the vocabulary lacks become their bytes."""
        out: list[int] = []
        runs = [(True, unit)] if self.characters.issuperset(unit) else groupby(unit, self.characters.__contains__)
        for known, run in runs:
            if known:
                for group in self.stream("".join(run)):
                    out += group
            else:
                out += [i for c in run for i in self.ids_of(c)]
        if self.partial and not self.partial.isdisjoint(out):
            out = [j for i in out for j in ([i] if i < len(self.names) else self.ids_of(self.strings[i]))]
        return tuple(out)

    def encode(self, text: str | None) -> list[int]:
        """Ids of ``text``; none for a null or empty one."""
        units = self.units.findall(self.library.normalize(text)) if text else []
        words = self.words
        found = list(map(words.get, units))
        if None in found:
            for k, unit in enumerate(units):
                if found[k] is None:
                    ids = found[k] = words.get(unit) or self.unit_ids(unit)
                    if len(unit) <= 2 * self.longest:
                        if len(words) >= REMEMBERED:
                            words.clear()
                        words[unit] = ids
        return list(chain.from_iterable(found))

    def ids_of(self, character: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the unknown id."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = "".join(map(self.shown.__getitem__, ids))
        if not text.isascii() and self.escaped.search(text):
            text = self.escaped.sub(lambda m: bytes(ord(c) - 0xDC00 for c in m[0]).decode(errors="replace"), text)
        return text.removeprefix(" ")


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for ``model``, built on first use."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, n_ids, round_trip) for each row of ``docs`` (doc_id, text).

    ``round_trip`` says whether decoding the ids gives the text back. It is false
    only for texts that the vocabulary's own normalization changes, such as those
    holding the character that stands for a space. A null or empty text has no
    ids. Repeated rows are encoded one by one; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(columns: dict[str, list]) -> dict[str, list]:
        own = encoder(model)
        ids = [own.encode(text) for text in columns["text"]]
        same = [own.decode(x) == (text or "") for x, text in zip(ids, columns["text"], strict=True)]
        return {"doc_id": columns["doc_id"], "ids": ids, "n_ids": list(map(len, ids)), "round_trip": same}

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>, n_ids long, round_trip boolean")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) for each row of ``encoded`` (doc_id, ids); null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(columns: dict[str, list]) -> dict[str, list]:
        return {"doc_id": columns["doc_id"], "text": [encoder(model).decode(x or []) for x in columns["ids"]]}

    return map_rows(encoded.select("doc_id", "ids"), run, "doc_id long, text string")
