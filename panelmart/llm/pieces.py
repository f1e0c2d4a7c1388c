"""Subword encoding and decoding: the likeliest split of a text into scored pieces.

Pieces lie in a double-array trie, so all pieces that start at a byte are found by following
one transition per byte. Many words walk the trie and the Viterbi recursion in lockstep.
A character without a piece falls back to its bytes. A space travels as the marker U+2581.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
_SPACED_WORD = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Trie:
    """State ``s`` moves on byte ``b`` to ``base[s] + b`` if that state's ``parent`` is ``s``.

    ``value`` is the number of the key that ends at a state, or -1.
    """

    base: np.ndarray
    parent: np.ndarray
    value: np.ndarray


def build_trie(keys: Sequence[bytes]) -> Trie:
    """Double-array trie of distinct, non-empty keys."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    size = 1024 + 4 * sum(map(len, keys))
    base, parent, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    todo, free = [(0, 0, len(order), 0)], 1
    while todo:
        state, low, high, depth = todo.pop()
        if low < high and len(keys[order[low]]) == depth:
            value[state] = order[low]
            low += 1
        groups: list[tuple[int, int, int]] = []
        for k in range(low, high):
            byte = keys[order[k]][depth]
            if groups and groups[-1][0] == byte:
                groups[-1] = (byte, groups[-1][1], k + 1)
            else:
                groups.append((byte, k, k + 1))
        if not groups:
            continue
        free = taken.index(0, free)
        spot = free
        while spot < groups[0][0] + 1 or any(taken[spot - groups[0][0] + byte] for byte, *_ in groups):
            spot = taken.index(0, spot + 1)
        base[state] = spot - groups[0][0]
        for byte, a, b in groups:
            child = base[state] + byte
            taken[child], parent[child] = 1, state
            todo.append((int(child), a, b, depth + 1))
    last = len(taken) - taken[::-1].index(1) + 256
    return Trie(base[:last], parent[:last], value[:last])


@dataclass
class PieceModel:
    """Pieces with log scores; ``byte_ids[b]`` is the id of byte ``b``'s fallback piece.

    ``surface[i]`` is what piece ``i`` decodes to, marker included; control pieces are empty.
    """

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    surface: list[bytes]
    trie: Trie = field(init=False)
    splits: bool = field(init=False)

    def __post_init__(self) -> None:
        self.trie = build_trie(self.pieces)
        # Words can be encoded apart if no piece reaches from a word over the next space.
        self.splits = not any(re.search(f"[^{MARKER}]{MARKER}", p.decode("utf-8", "replace")) for p in self.pieces)
        self._known: dict[str, bytes] = {}

    def encode_words(self, found: Sequence[str]) -> list[bytes]:
        """Ids of the best split of each word, taken as it stands, as packed 32-bit integers."""
        data = [w.replace(" ", MARKER).encode("utf-8", "surrogatepass") for w in found]
        buf = np.frombuffer(b"".join(data) + b"\0", dtype=np.uint8)
        length = np.array([len(d) for d in data], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(length)])
        begins = np.flatnonzero((buf[:-1] & 0xC0) != 0x80)
        word_end = np.repeat(first[1:], length)[begins] if len(begins) else begins
        char_end = np.append(begins[1:], len(buf) - 1)
        # Follow the trie from every character at once and note each piece met on the way.
        hits = []
        at, state, place = np.arange(len(begins)), np.zeros(len(begins), dtype=np.int64), begins.copy()
        single = np.zeros(len(begins), dtype=bool)
        while len(at):
            alive = place < word_end[at]
            at, state, place = at[alive], state[alive], place[alive]
            step = self.trie.base[state] + buf[place]
            ok = self.trie.parent[step] == state
            at, state, place = at[ok], step[ok], place[ok] + 1
            piece = self.trie.value[state]
            full = piece >= 0
            single[at[full & (place == char_end[at])]] = True
            hits.append((at[full], place[full], piece[full]))
        rest = np.flatnonzero(~single)
        hits.append((rest, char_end[rest], np.full(len(rest), -1)))
        at, stop, piece = (np.concatenate(c) for c in zip(*hits))
        score = np.where(piece >= 0, self.scores[piece], self.scores.min() - 10)
        # Viterbi: starts in order of their place in the word, all words side by side.
        rank = begins[at] - np.repeat(first[:-1], length)[begins[at]]
        small = rank.astype(np.uint16) if rank.max(initial=0) < 1 << 16 else rank
        order = np.argsort(small, kind="stable")
        at, stop, piece, score, rank = at[order], stop[order], piece[order], score[order], rank[order]
        # A word's end is the next one's start, so ends are kept one place further per word.
        shift = np.repeat(np.arange(len(data)), length)
        start_at = begins[at] + shift[begins[at]]
        stop_at = stop + shift[begins[at]]
        best = np.full(len(buf) + len(data) + 1, -np.inf)
        best[first[:-1] + np.arange(len(data))] = 0
        back = np.zeros(len(best), dtype=np.int64)
        edges = np.flatnonzero(np.diff(rank, prepend=-1))
        for a, b in zip(edges, np.append(edges[1:], len(rank))):
            total = best[start_at[a:b]] + score[a:b]
            better = np.flatnonzero(total > best[stop_at[a:b]])
            best[stop_at[a:b][better]] = total[better]
            back[stop_at[a:b][better]] = a + better
        # Walk back from every word's end, again side by side, and turn the steps around.
        word, place = np.arange(len(data)), first[1:] + np.arange(len(data))
        steps, owners = [], []
        while len(word):
            open_ = place > first[word] + word
            word, place = word[open_], place[open_]
            step = back[place]
            steps.append(step)
            owners.append(word)
            place = start_at[step]
        step, owner = np.concatenate(steps)[::-1], np.concatenate(owners)[::-1]
        order = np.argsort(owner, kind="stable")
        step, owner = step[order], owner[order]
        # A character without a piece takes one id per byte.
        bytes_each = np.where(piece[step] >= 0, 1, stop[step] - begins[at[step]])
        source = np.repeat(step, bytes_each)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(bytes_each) - bytes_each, bytes_each)
        ids = np.where(piece[source] >= 0, self.ids[piece[source]], self.byte_ids[buf[begins[at[source]] + nth]])
        ends = 4 * np.cumsum(np.bincount(owner, bytes_each, len(data)).astype(np.int64))
        joined = ids.astype(np.int32).tobytes()
        return [joined[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: Sequence[str], remember: int = 400_000) -> list[np.ndarray]:
        """Ids of every whole text. The first ``remember`` words met are kept for later calls."""
        spaced = [_SPACED_WORD.findall(" " + t) if self.splits else [" " + t] for t in texts]
        spaced = [s if t else [] for s, t in zip(spaced, texts)]
        new = list({w for s in spaced for w in s if w not in self._known})
        full = len(self._known) >= remember
        for k in range(0, len(new), 4_000):
            part = new[k : k + 4_000]
            self._known.update(zip(part, self.encode_words(part)))
        known = self._known
        out = [np.frombuffer(b"".join([known[w] for w in s]), dtype=np.int32) for s in spaced]
        if full:
            for w in new:
                del known[w]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the marker that opens every encoded text is left out."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").replace(MARKER, " ").removeprefix(" ")


def load_pieces(model_file: str, ranked: bool = False) -> PieceModel:
    """Read pieces and scores from a SentencePiece model file.

    A merge-based model stores ranks, not log scores. With ``ranked``, the piece of rank r
    gets the log probability that Zipf's law gives it: 1 / (r + 1), scaled to a sum of 1.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if ranked:
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable"), kind="stable"))
        scores = np.log(weights / weights.sum())
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
    surface = [b""] * size
    for i in plain:
        surface[i] = model.id_to_piece(i).encode()
    for b, i in enumerate(byte_ids):
        if not model.is_byte(int(i)):
            raise ValueError(f"{model_file} has no piece for byte {b}")
        surface[i] = bytes([b])
    return PieceModel([surface[i] for i in plain], np.array(plain, dtype=np.int32), scores, byte_ids, surface)


def encode_documents(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces``, and whether they decode to the text again.

    NULL and empty texts have no pieces. Only texts that hold the marker itself come back
    changed: with spaces in its place.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = shared.value.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                same = [shared.value.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(np.diff(ends)), pa.array(same)],
                    ["doc_id", "piece_ids", "n_pieces", "round_trip"],
                )

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, piece_ids array<int>, n_pieces int, round_trip boolean")
