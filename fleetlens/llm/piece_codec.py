"""Encode texts into SentencePiece ids with seeded merge-dropout, and decode them.

A text is cut at spaces, which no piece but a run of spaces crosses, and each unit is
merged on its own: neighbouring pieces wait in an agenda by the rank of the piece they
would make, the best merge first. When a merge comes up, a keyed hash of the seed, the
document's id, the unit's place in the text and the merge's turn decides whether it is
skipped for good. So each occurrence of a word is cut on its own, one seed always gives
one segmentation, other seeds give others, and all of them decode to the same text.

What a unit becomes depends only on the turns that are skipped. Workers remember it for
each unit and choice of turns, and draw only the choice for each occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A run of spaces with what follows up to the next space; a line break and a space sign stand alone.
UNITS = re.compile(rf" *[^ \n{SPACE}]+| +|\n|{SPACE}")
#: Texts that are cut into units together.
STEP_TEXTS = 500
#: Ways to cut units that a worker remembers.
CACHE_CUTS = 800_000


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` and ``ranks`` (0 is merged first) of ordinary pieces, ids of the 256 byte pieces, and the bytes of each id."""

    ids: dict[str, int]
    ranks: dict[str, int]
    bytes_at: tuple[int, ...]
    raw: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback that leaves text as it is but for a space put in front."""
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids):
            raise ValueError("pieces of this model cross spaces or line breaks")
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        bytes_at = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        raw = [b""] * len(every)
        for piece, i in ids.items():
            raw[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(bytes_at):
            raw[i] = bytes([b])
        return cls(ids, {model.id_to_piece(i): r for r, i in enumerate(order)}, tuple(bytes_at), tuple(raw))


#: Rank of a pair that makes no piece or was skipped.
NO_MERGE = 2**31 - 1
#: Characters of the longest units that are merged side by side; each longer one stands alone.
WIDTHS = (8, 12, 16, 24, 48, 96, 192, 384)
#: Characters that are merged at once, about.
STEP_CHARACTERS = 1_000_000
#: Characters of the longest units whose cuts are remembered.
LONGEST_KEPT = 48


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the ranges [start, start + length), one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


class Numbers:
    """A number array that grows at its end."""

    def __init__(self, dtype: type):
        self._room, self.size = np.zeros(1024, dtype), 0

    def add(self, new: np.ndarray) -> None:
        end = self.size + len(new)
        if end > len(self._room):
            self._room = np.r_[self._room[: self.size], np.zeros(end, self._room.dtype)]
        self._room[self.size : end] = new
        self.size = end

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._room[places]


class Merger:
    """Merges many units at a time: each row of a matrix is the agenda of one unit."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.bytes_at = vocabulary.ids, np.array(vocabulary.bytes_at, np.int32)
        ranks = vocabulary.ranks
        self.id_of_rank = np.array([self.ids[p] for p in sorted(ranks, key=ranks.get)], np.int32)
        # A character without a piece of its own is kept as a negative number until the end.
        self.id_of_letter = -1 - np.arange(0x110000, dtype=np.int32)
        letters = [p for p in self.ids if len(p) == 1]
        self.id_of_letter[[ord(p) for p in letters]] = [self.ids[p] for p in letters]
        pairs = sorted((self.ids[p[:i]] << 32 | self.ids[p[i:]], r) for p, r in ranks.items() for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks)
        self.pairs = np.array([*(p[0] for p in pairs), 2**62], np.int64)
        self.pair_ranks = np.array([*(p[1] for p in pairs), NO_MERGE], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of two pieces; those with a negative id have none."""
        found = np.full(left.shape, NO_MERGE, np.int32)
        real = np.flatnonzero((left >= 0) & (right >= 0))
        wanted = left[real].astype(np.int64) << 32 | right[real]
        where = np.searchsorted(self.pairs, wanted)
        found[real] = np.where(self.pairs[where] == wanted, self.pair_ranks[where], NO_MERGE)
        return found

    def merge(self, units: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all units, in which spaces are written as ``SPACE``; for each unit, where its ids
        start and how many they are; and how many merges came up. ``skips``: for each unit a row with
        the turns, from 0, at which the merge that comes up is skipped; negative numbers are none."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        turns = np.zeros(len(units), np.int64)
        size = np.fromiter(map(len, units), np.int64, len(units))
        group = np.searchsorted(WIDTHS, size)
        alone = np.flatnonzero(group == len(WIDTHS))
        together = [(np.flatnonzero(group == g), width) for g, width in enumerate(WIDTHS)]
        sides = [part for rows, width in together for part in np.array_split(rows, len(rows) * width // STEP_CHARACTERS + 1)]
        for rows in [*sides, *alone[:, None]]:
            if len(rows):
                self._merge_rows([units[i] for i in rows], rows, skips[rows], found, turns)
        start, n_ids = np.zeros((2, len(units)), np.int64)
        if not found:
            return np.zeros(0, np.int32), start, n_ids, turns
        line, in_line, ids = map(np.concatenate, zip(*found))
        start[line], n_ids[line] = np.cumsum(in_line) - in_line, in_line
        return ids, start, n_ids, turns

    def _merge_rows(self, units: list[str], line: np.ndarray, skips: np.ndarray, found: list, turns: np.ndarray) -> None:
        width = max(2, *map(len, units))
        padded = np.frombuffer("".join([u.ljust(width, "\0") for u in units]).encode("utf-32-le"), np.uint32)
        ids = self.id_of_letter[padded].reshape(-1, width)
        size = np.fromiter(map(len, units), np.int64, len(units))
        turn = np.zeros(len(units), np.int64)
        ranks = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1)
        while len(ids):
            row = np.arange(len(ids))
            at = ranks.argmin(axis=1)
            best = ranks[row, at]
            skipped = row
            while len(skipped := skipped[(best[skipped] < NO_MERGE) & (skips[skipped] == turn[skipped, None]).any(axis=1)]):
                ranks[skipped, at[skipped]] = NO_MERGE
                turn[skipped] += 1
                at[skipped] = ranks[skipped].argmin(axis=1)
                best[skipped] = ranks[skipped, at[skipped]]
            live = best < NO_MERGE
            if not live.all():
                found.append((line[~live], *self._spell(ids[~live], size[~live])))
                turns[line[~live]] = turn[~live]
                ids, ranks, size, skips, turn, line, at, best = (x[live] for x in (ids, ranks, size, skips, turn, line, at, best))
                row = np.arange(len(ids))
            if not len(ids):
                break
            # Every unit left merges one pair, so all rows get shorter by one.
            new = self.id_of_rank[best]
            ids[row, at] = new
            if ids.shape[1] > 2:
                ids = np.where(np.arange(ids.shape[1] - 1) <= at[:, None], ids[:, :-1], ids[:, 1:])
            else:
                ids[:, 1] = -1
            size -= 1
            turn += 1
            if ranks.shape[1] > 1:
                ranks = np.where(np.arange(ranks.shape[1] - 1) < at[:, None], ranks[:, :-1], ranks[:, 1:])
            else:
                ranks[:] = NO_MERGE
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self._rank(new[right], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._rank(ids[left, at[left] - 1], new[left])

    def _spell(self, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids merged units have, and these ids; characters without a piece become bytes."""
        spelt = ids[np.arange(ids.shape[1]) < size[:, None]]
        odd = np.flatnonzero(spelt < 0)
        if not len(odd):
            return size, spelt
        letters = [chr(-1 - i).encode() for i in spelt[odd].tolist()]
        width = np.ones(len(spelt), np.int64)
        width[odd] = list(map(len, letters))
        longer = np.repeat(spelt, width)
        longer[ranges((np.cumsum(width) - width)[odd], width[odd])] = self.bytes_at[np.frombuffer(b"".join(letters), np.uint8)]
        ends = np.r_[0, np.cumsum(width)][np.r_[0, np.cumsum(size)]]
        return np.diff(ends), longer


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers (the last steps of SplitMix64)."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


class Cuts:
    """Ways to cut units, as a tree: below a unit's way without skips are those with a first
    skip at each turn, below these the ones with a second skip, and so on."""

    def __init__(self, merger: Merger, dropout: float):
        self.merger, self.dropout = merger, dropout
        self.clear()

    def clear(self) -> None:
        #: Ways by unit, and by the way above and the merges that are made before the next skip.
        self.first: dict[str, int] = {}
        self.below: dict[int, int] = {}
        #: For each way its unit, its skipped turns, where its ids start in ``ids``, how many
        #: they are, and how many merges come up after the last skip.
        self.units: list[str] = []
        self.skips: list[tuple[int, ...]] = []
        self.start, self.n_ids, self.ahead = Numbers(np.int64), Numbers(np.int64), Numbers(np.int64)
        self.ids = Numbers(np.int32)

    def _add(self, units: list[str], skips: list[tuple[int, ...]]) -> range:
        """New ways; those in one call have equally many skips."""
        ids, start, n_ids, turns = self.merger.merge([u.replace(" ", SPACE) for u in units], np.array(skips, np.int64).reshape(len(units), len(skips[0]) if skips else 0))
        last = np.array([s[-1] + 1 if s else 0 for s in skips], np.int64)
        return self._keep(units, skips, ids, start, n_ids, turns - last)

    def _keep(self, units: list[str], skips: list[tuple[int, ...]], ids: np.ndarray, start: np.ndarray, n_ids: np.ndarray, ahead: np.ndarray) -> range:
        first = len(self.units)
        self.units += units
        self.skips += skips
        self.start.add(self.ids.size + start)
        self.ids.add(ids)
        self.n_ids.add(n_ids)
        self.ahead.add(ahead)
        return range(first, len(self.units))

    def _made(self, keys: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many merges are made before the skip number ``turn``, if each is skipped with the chance ``dropout``."""
        chance = (mixed(keys + np.asarray(turn, np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(11)) * 2.0**-53
        return np.minimum(np.log1p(-chance) / log(max(1 - self.dropout, 1e-300)), 2**31 - 1).astype(np.int64)

    def _encode_long(self, units: list[str], keys: np.ndarray, long: np.ndarray, start: np.ndarray, n_ids: np.ndarray) -> None:
        """Cut long units, which seldom come twice alike, with all their skips at once. Their ids are
        put at the end of ``ids``; ``start`` and ``n_ids`` are set for them."""
        long = long[np.argsort([len(units[i]) for i in long], kind="stable")]
        # Each merge brings two new pairs at most, so no more merges than these come up.
        most = np.array([3 * len(units[i]) for i in long], np.int64)
        for part in np.split(np.arange(len(long)), np.flatnonzero(np.diff(np.cumsum(most) // STEP_CHARACTERS)) + 1):
            if len(part):
                rows, turns = long[part], most[part].max() if self.dropout else 0
                skips = np.cumsum(self._made(keys[rows, None], np.arange(turns)) + 1, axis=1) - 1
                skips = np.where(skips < most[part, None], skips, -1)
                skips = skips[:, : (skips >= 0).sum(axis=1).max(initial=0)]
                ids, at, n_ids[rows], _ = self.merger.merge([units[i].replace(" ", SPACE) for i in rows], skips)
                start[rows] = self.ids.size + at
                self.ids.add(ids)

    def encode(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has. ``keys``: a 64-bit number for each text."""
        if len(self.units) > CACHE_CUTS:
            self.clear()
        by_text = [UNITS.findall(" " + t) if t else [] for t in texts]
        size = np.fromiter(map(len, by_text), np.int64, len(texts))
        ends = np.cumsum(np.r_[0, size])
        units = list(chain.from_iterable(by_text))
        new = list(set(units).difference(self.first))
        short = [u for u in new if len(u) <= LONGEST_KEPT and u != SPACE]
        self.first.update(zip(short, self._add(short, [()] * len(short))))
        # The space sign itself is no piece of text: it is spelt in bytes. Long units get their ids below.
        other = [u for u in new if len(u) > LONGEST_KEPT or u == SPACE]
        sign = self.merger.bytes_at[list(SPACE.encode())]
        is_sign = np.array([u == SPACE for u in other], np.int64)
        self.first.update(zip(other, self._keep(other, [()] * len(other), sign, 0 * is_sign, len(sign) * is_sign, is_sign - 1)))
        way = np.fromiter(map(self.first.__getitem__, units), np.int64, len(units))
        place = np.arange(len(units)) - np.repeat(ends[:-1], size)
        keys = mixed(np.repeat(keys, size) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        long = np.flatnonzero(self.ahead[way] < 0)
        open_, turn = np.arange(len(units) if self.dropout else 0), 0
        while len(open_):
            made = self._made(keys[open_], turn)
            skips = made < self.ahead[way[open_]]
            open_, turn = open_[skips], turn + 1
            wanted, which = np.unique(way[open_] << 32 | made[skips], return_inverse=True)
            wanted = wanted.tolist()
            new = [w for w in wanted if w not in self.below]
            above = [(w >> 32, w & 2**32 - 1) for w in new]
            deeper = [(*s, (s[-1] + 1 if s else 0) + n) for s, n in ((self.skips[a], n) for a, n in above)]
            self.below.update(zip(new, self._add([self.units[a] for a, _ in above], deeper)))
            way[open_] = np.fromiter(map(self.below.__getitem__, wanted), np.int64, len(wanted))[which]
        start, n_ids = self.start[way], self.n_ids[way]
        kept = self.ids.size
        self._encode_long(units, keys, long, start, n_ids)
        ids = self.ids[ranges(start, n_ids)]
        self.ids.size = kept
        return ids, np.diff(np.r_[0, np.cumsum(n_ids)][ends])


def decode_ids(ids: Sequence[int], raw: tuple[bytes, ...]) -> str:
    """The text of some ids; the space that encoding puts in front goes."""
    return b"".join([raw[i] for i in ids]).decode()[1:]


def encode_pieces(model: str, text_col: str, key_col: str, spark, dropout: float = 0.1, seed: int = 7) -> Column:
    """An array of ids for the text in ``text_col``.

    ``model``: path, on the driver, of the model file. The value in ``key_col`` (any
    type, null too) and a word's place in the text decide how the word is cut.
    ``dropout`` 0 gives the library's own segmentation. Null and empty texts give no ids.
    """
    # The vocabulary has the size of the model file, whatever the corpus.
    shared = spark.sparkContext.broadcast(Vocabulary.load(model))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cuts = Cuts(Merger(shared.value), dropout)
        for texts, keys in batches:
            keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            steps = [cuts.encode(texts.slice(i, STEP_TEXTS).to_pylist(), keys[i : i + STEP_TEXTS]) for i in range(0, max(1, len(texts)), STEP_TEXTS)]
            ids, n_ids = map(np.concatenate, zip(*steps))
            yield pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_ids)], pa.int32()), pa.array(ids))

    return encode(F.col(text_col), F.xxhash64(F.lit(seed), F.col(key_col)))


def decode_pieces(model: str, ids_col: str, spark) -> Column:
    """The text of an array of ids; an empty one for null or no ids."""
    shared = spark.sparkContext.broadcast(Vocabulary.load(model).raw)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decode_ids(ids.as_py() or [], shared.value) for ids in batch], pa.string())

    return decode(F.col(ids_col))


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", dropout: float = 0.1, seed: int = 7) -> DataFrame:
    """Rows (``id_col``, n_pieces, pieces), one for each row of ``docs``. Rows that repeat an
    id and text get the same pieces. Other columns are ignored."""
    ids = encode_pieces(model, text_col, id_col, docs.sparkSession, dropout, seed)
    return docs.select(F.col(id_col), ids.alias("pieces")).select(id_col, F.size("pieces").cast("long").alias("n_pieces"), "pieces")
