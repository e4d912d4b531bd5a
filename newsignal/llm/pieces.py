"""SentencePiece encoding with N-best segmentations, and decoding.

A text is a path through the lattice of vocabulary pieces that cover it.  The
best score of every prefix is found forwards; it is then the exact heuristic
of an A-star search backwards from the end, which meets complete paths in the
order of their scores.  No piece holds a space after another character, so
the lattice falls apart into words, and a word that comes again is looked up.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from newsignal.llm.buffers import slices, text_bytes

SPACE = "▁"
WORDS = re.compile(r" *[^ \n]+|\n| +")
SCALE = 1_000_000
REMEMBERED = 200_000
FAR = 1 << 50


@dataclass
class PieceVocabulary:
    """``scores`` maps each piece to its id and score, and each other start of a piece to None.

    Scores are whole millionths of a natural logarithm, so sums are exact.
    ``byte_ids`` are the pieces for the 256 bytes, for characters without one.
    """

    scores: dict[str, tuple[int, int] | None]
    texts: list[bytes]
    byte_ids: list[int]
    byte_score: int


def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece model file with byte pieces.

    A BPE model holds merge ranks in place of probabilities; the piece of rank
    r is then given the probability of the r-th word under Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    given = [model.get_score(i) for i in plain]
    if min(given) < -1000:
        total = log(sum(1 / r for r in range(1, len(plain) + 1)))
        order = sorted(range(len(plain)), key=lambda k: -given[k])
        for rank, k in enumerate(order, 1):
            given[k] = -log(rank) - total
    scores: dict[str, tuple[int, int] | None] = {}
    texts = [b""] * n
    for i, s in zip(plain, given, strict=True):
        piece = model.id_to_piece(i).replace(SPACE, " ")
        texts[i] = piece.encode()
        if re.search(r"[^ ] |\n.|.\n", piece):
            raise ValueError(f"piece {i} spans words")
        scores[piece] = (i, round(s * SCALE))
        for end in range(1, len(piece)):
            scores.setdefault(piece[:end], None)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model has no byte pieces")
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    return PieceVocabulary(scores, texts, byte_ids, round((min(given) - 1) * SCALE))


def segment(word: str, vocabulary: PieceVocabulary, n_best: int) -> list[tuple[int, tuple[int, ...]]]:
    """The ``n_best`` segmentations of ``word`` as (score, piece ids), best first; fewer if there are no more."""
    table, n = vocabulary.scores, len(word)
    best: list[int | None] = [0] + [None] * n
    into: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
    for i in range(n):
        here = best[i]
        if here is None:
            continue
        end = i + 1
        while end <= n:
            found = table.get(word[i:end], 0)
            if found == 0:
                break
            if found:
                into[end].append((i, found[1], (found[0],)))
                if best[end] is None or here + found[1] > best[end]:
                    best[end] = here + found[1]
            end += 1
        if not table.get(word[i]):
            raw = word[i].encode("utf-8", "surrogatepass")
            score = len(raw) * vocabulary.byte_score
            into[i + 1].append((i, score, tuple(vocabulary.byte_ids[b] for b in raw)))
            if best[i + 1] is None or here + score > best[i + 1]:
                best[i + 1] = here + score
    # Ties go to the path that is nearest the start, so equal scores don't widen the search.
    # The first path so takes the longest of equally good last pieces at each step; Lattice does the same.
    found_paths, count = [], 0
    heap: list[tuple[int, int, int, int, tuple | None]] = [(-best[n], n, 0, 0, None)]
    while heap and len(found_paths) < n_best:
        cost, at, _, after, path = heapq.heappop(heap)
        if at == 0:
            ids: list[int] = []
            while path is not None:
                ids += path[0]
                path = path[1]
            found_paths.append((-cost, tuple(ids)))
            continue
        for i, score, ids_here in into[at]:
            count += 1
            heapq.heappush(heap, (-(best[i] + score + after), i, count, score + after, (ids_here, path)))
    return found_paths


class Lattice:
    """The vocabulary as a sorted table of trie steps, to segment many words at once.

    As the heuristic of the A-star search is exact, its first path follows the
    best last piece from the end of the word back; that is what is done here.
    """

    LONGEST = 40
    BATCH = 2000

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        nodes = {piece: k for k, piece in enumerate(vocabulary.scores, 1)} | {"": 0}
        chars = np.unique(np.array([ord(p[-1]) for p in vocabulary.scores], np.int64))
        self.width = len(chars) + 1
        self.codes = np.full(0x110000, len(chars), np.uint16)
        self.codes[chars] = np.arange(len(chars))
        steps = np.array([nodes[p[:-1]] * self.width + int(self.codes[ord(p[-1])]) for p in vocabulary.scores])
        order = np.argsort(steps)
        found = [x or (-1, 0) for x in vocabulary.scores.values()]
        self.steps, self.node = np.append(steps[order], 1 << 62), np.append(order + 1, 0)
        self.ids, self.scores = (np.array([-1, *(x[k] for x in found)], np.int64) for k in (0, 1))
        self.longest_piece = max(map(len, vocabulary.scores))

    def first_choices(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, int, int]]]:
        """Each word with its best ids, their score, and by how much the next segmentation is worse.

        The second path leaves the best one at one place, so that difference is
        the least loss among the other pieces that end on the best path.
        """
        single = self.vocabulary.scores
        slow = [w for w in words if len(w) > self.LONGEST or not all(map(single.get, w))]
        for w in slow:  # with characters that only bytes can spell, or very long
            paths = segment(w, self.vocabulary, 2)
            yield w, (np.array(paths[0][1], np.int32).tobytes(), paths[0][0], paths[0][0] - paths[1][0] if len(paths) > 1 else FAR)
        if slow:
            slow = set(slow)
            words = [w for w in words if w not in slow]
        words.sort(key=len)
        for lo in range(0, len(words), self.BATCH):
            yield from self._choose(words[lo : lo + self.BATCH])

    def _choose(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, int, int]]]:
        n, sizes = len(words), np.array([len(w) for w in words])
        longest = int(sizes.max())
        chars = np.full((longest + 1, n), self.width - 1, np.int64)
        row = np.repeat(np.arange(n), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chars[at, row] = self.codes[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        # Pieces by their length less one, start and word.
        score = np.full((min(self.longest_piece, longest), longest, n), -FAR)
        piece = np.full(score.shape, -1, np.int32)
        node = np.zeros(len(row), np.int64)
        for k in range(len(score)):
            key = node * self.width + chars[np.minimum(at + k, longest), row]
            where = np.searchsorted(self.steps, key)
            go = self.steps[where] == key
            row, at, node = row[go], at[go], self.node[where[go]]
            full = self.ids[node] >= 0
            score[k, at[full], row[full]], piece[k, at[full], row[full]] = self.scores[node[full]], self.ids[node[full]]
        best, loss, step = np.zeros((longest + 1, n), np.int64), np.zeros((longest + 1, n), np.int64), np.zeros((longest + 1, n), np.int64)
        for end in range(1, longest + 1):
            k = np.arange(min(end, len(score)))
            paths = best[end - 1 - k] + score[k, end - 1 - k]
            step[end] = k[-1] - paths[::-1].argmax(0)  # the longest of equally good last pieces
            best[end] = paths.max(0)
            paths[step[end], np.arange(n)] = -FAR
            loss[end] = best[end] - paths.max(0)
        end, every, gap, ids = sizes.copy(), np.arange(n), np.full(n, FAR), np.full((n, longest), -1, np.int32)
        count = np.zeros(n, np.int64)
        while len(every):
            k = step[end, every]
            gap[every] = np.minimum(gap[every], loss[end, every])
            end = end - 1 - k
            count[every] += 1
            ids[every, longest - count[every]] = piece[k, end, every]
            every, end = every[end > 0], end[end > 0]
        total, flat = best[sizes, np.arange(n)].tolist(), ids.tobytes()
        for i, (w, c, g) in enumerate(zip(words, count.tolist(), gap.tolist(), strict=True)):
            stop = (i + 1) * longest * 4
            yield w, (flat[stop - 4 * c : stop], total[i], g if g < FAR // 2 else FAR)


class WordTable:
    """Best segmentations of the words met so far; those of the last generation stay at hand when it is full."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.lattice, self.now, self.old = Lattice(vocabulary), {}, {}

    def learn(self, words: list[str]) -> None:
        new = set(words).difference(self.now)
        if len(self.now) + len(new) > REMEMBERED:
            self.old, self.now = self.now, {}
            new = set(words)
        known = self.old.keys() & new
        self.now.update({w: self.old[w] for w in known})
        self.now.update(self.lattice.first_choices(list(new - known)))


def segment_text(words: list[str], table: WordTable, n_best: int) -> list[tuple[int, bytes]]:
    """The ``n_best`` segmentations of a text's words, all in ``table``, as (score, int32 ids); none without words."""
    if not words:
        return []
    entries = list(map(table.now.__getitem__, words))
    ids = [e[0] for e in entries]
    score = sum([e[1] for e in entries])
    out = [(score, b"".join(ids))]
    if n_best > 1:
        # Only the words whose second choice costs least can differ in the n_best paths.
        gaps = [e[2] for e in entries]
        choices: list[tuple[int, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0, ())]
        for at in heapq.nsmallest(n_best - 1, range(len(gaps)), key=gaps.__getitem__):
            best, *others = segment(words[at], table.lattice.vocabulary, n_best)
            more = [(loss + best[0] - s, (*swaps, (at, other))) for loss, swaps in choices for s, other in others]
            choices = heapq.nsmallest(n_best, choices + more)
        for loss, swaps in choices[1:]:
            changed = ids.copy()
            for at, other in swaps:
                changed[at] = np.array(other, np.int32).tobytes()
            out.append((score - loss, b"".join(changed)))
    return out


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", n_best: int = 1) -> DataFrame:
    """The columns of ``docs`` with ids, score and others.

    ``ids`` is the best segmentation of the whole text and ``score`` its log
    probability; ``others`` holds the next ``n_best`` - 1 as structs of both,
    in order.  Null and empty texts have no ids and score 0.  Columns of these
    names are replaced.
    """
    kept = docs.drop("ids", "score", "others")
    ids = T.ArrayType(T.IntegerType())
    other = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("ids", ids)])
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", ids), T.StructField("score", T.DoubleType()), T.StructField("others", T.ArrayType(other))])
    at = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for batch in batches:
            for lo, hi, _, _ in slices(*text_bytes(batch.column(at))):
                part = batch.slice(lo, hi - lo)
                words = [WORDS.findall(" " + t) if t else [] for t in part.column(at).to_pylist()]
                table.learn(list(chain.from_iterable(words)))
                found = [segment_text(w, table, n_best) for w in words]
                rest = [p[1:] for p in found]
                flat = [x for p in rest for x in p]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in rest])]).astype(np.int32)
                more = pa.StructArray.from_arrays([pa.array([s / SCALE for s, _ in flat], pa.float64()), _lists([b for _, b in flat])], ["score", "ids"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _lists([p[0][1] if p else b"" for p in found]), pa.array([p[0][0] / SCALE if p else 0.0 for p in found]), pa.ListArray.from_arrays(pa.array(ends), more)],
                    names=schema.names,
                )

    return kept.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """The columns of ``encoded`` with the text of the ids; empty for null and empty lists, null if an id is unknown."""
    kept = encoded.drop(out_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(out_col, T.StringType())])
    at = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = vocabulary.texts
        for batch in batches:
            column = batch.column(at)
            values, ends = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))])
            out = []
            for lo, hi in zip(ends[:-1], ends[1:], strict=True):
                own = values[lo:hi]
                known = not len(own) or (own.min() >= 0 and own.max() < len(texts))
                out.append(b"".join(map(texts.__getitem__, own.tolist()))[1:].decode("utf-8", "replace") if known else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=schema.names)

    return kept.mapInArrow(decode, schema)
